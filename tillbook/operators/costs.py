"""ERP cost sheet processing: map ERP style codes to storefront SKUs and inventory items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    greatest,
    length,
    lit,
    lpad,
    max_by,
    regexp_replace,
    right,
    sequence,
    when,
)

from tillbook.functions.money import or_zero
from tillbook.functions.text import (
    after_last,
    before_last,
    is_not_blank,
    is_full_match,
    null_as_empty,
    strip,
)
from tillbook.operators.catalog import get_latest_variants
from tillbook.operators.relational import last_per_key, skew_safe_join
from tillbook.schemas import COST_COLUMNS, UNIT_COST_TYPE

# ERP style affixes and their storefront replacements, applied in this order.
_STYLE_AFFIX_REPLACEMENTS = (
    (r"\AW", ""),
    (r"W\z", ""),
    (r"WC\z", ""),
    (r"-[12]F\z", "-5"),
    (r"-[12]\z", ""),
)
_COLOR_DIGITS = 3
_COST_PATTERN = r"[+-]?[0-9]{1,12}(\.[0-9]+)?"

SKU_KEY = ["style_color", "dim"]
SHEET_KEY = ["file_name", *SKU_KEY]


def to_storefront_style(style: Column) -> Column:
    """Convert an ERP style code to the storefront format by stripping or replacing its affixes."""
    for pattern, replacement in _STYLE_AFFIX_REPLACEMENTS:
        style = regexp_replace(style, pattern, replacement)
    return style


def _trim_or_empty(name: str) -> Column:
    return null_as_empty(strip(name))


def _classify_cost() -> Column:
    cost = _trim_or_empty("cost")
    return (
        when(is_full_match(cost, _COST_PATTERN), "valid")
        .when(cost == "", "missing_cost")
        .otherwise("bad_cost")
    )


def normalize(sheet: DataFrame) -> DataFrame:
    """Convert cost rows to the storefront format, with the cost validation result as ``verdict``."""
    style = to_storefront_style(_trim_or_empty("style"))
    code = _trim_or_empty("clrcde")
    color = lpad(code, greatest(length(code), lit(_COLOR_DIGITS)), "0")
    return sheet.select(
        "seq",
        "file_name",
        style.alias("style"),
        color.alias("color"),
        concat(style, lit("-"), color).alias("style_color"),
        _trim_or_empty("dim").alias("dim"),
        when(
            _classify_cost() == "valid", _trim_or_empty("cost").try_cast(UNIT_COST_TYPE)
        ).alias("cost"),
        _classify_cost().alias("verdict"),
        _trim_or_empty("cost").alias("written_cost"),
    )


def get_valid_costs(sheet: DataFrame) -> DataFrame:
    """Return the normalized rows that have a valid cost."""
    return normalize(sheet).filter(col("verdict") == "valid")


def get_invalid_costs(sheet: DataFrame) -> DataFrame:
    """Return the raw rows whose cost is missing or malformed, with the rejection ``reason``."""
    return sheet.withColumn("reason", _classify_cost()).filter(col("reason") != "valid")


def deduplicate_by_sheet_key(valid_costs: DataFrame) -> DataFrame:
    """Aggregate valid rows to one per file, style-color and dim: the unit of work and progress."""
    return valid_costs.groupBy(*SHEET_KEY).agg(
        count("*").alias("sheet_rows"),
        F.max("seq").alias("sheet_seq"),
        max_by("cost", "seq").alias("cost"),
        F.min("cost").alias("min_cost"),
        F.max("cost").alias("max_cost"),
    )


def format_progress_entry() -> Column:
    """Format a sheet key as a progress log entry."""
    return concat_ws(",", *SHEET_KEY).alias("entry")


def mark_finished(sheet_keys: DataFrame, progress: DataFrame) -> DataFrame:
    """Add a ``skipped`` flag that is true for keys already in the log's ``entry`` column."""
    finished = progress.select("entry").distinct().withColumn("skipped", lit(True))
    joined = sheet_keys.select("*", format_progress_entry()).join(
        finished, "entry", "left"
    )
    return joined.withColumn("skipped", col("skipped").isNotNull()).drop("entry")


def _has_three_segments() -> Column:
    return col("sku").like("%-%-%")


def explode_sku_keys(variants: DataFrame) -> DataFrame:
    """Explode each item into every style-color and dim join key that matches it.

    A SKU has the form ``style-color-size`` and a dim is any suffix of the size, so ``34DD`` matches
    ``DD``, ``D`` and the empty dim. Enumerating the suffixes makes matching a plain equi-join.
    """
    size = after_last("sku", "-")
    parts = variants.filter(_has_three_segments()).select(
        "inventory_item_id",
        before_last("sku", "-").alias("style_color"),
        size.alias("size"),
    )
    suffixes = parts.withColumn("kept", explode(sequence(lit(0), length("size"))))
    return suffixes.select(
        "inventory_item_id", "style_color", right("size", "kept").alias("dim")
    )


def match_items(sheet_keys: DataFrame, variants: DataFrame) -> DataFrame:
    """Return one row per sheet key and matching inventory item."""
    return skew_safe_join(sheet_keys, explode_sku_keys(variants), SKU_KEY).distinct()


def resolve_final_costs(matches: DataFrame) -> DataFrame:
    """Return each item's latest cost and the number of sheet rows that matched the item."""
    costs = matches.select(
        "inventory_item_id", *SHEET_KEY, "cost", "sheet_seq", "sheet_rows"
    )
    return last_per_key(
        costs, ["inventory_item_id"], ["sheet_seq"], sheet_rows=F.sum("sheet_rows")
    )


def item_costs(sheet: DataFrame, variants: DataFrame) -> DataFrame:
    """Return each item's final cost after applying an entire raw cost sheet."""
    return resolve_final_costs(
        match_items(deduplicate_by_sheet_key(get_valid_costs(sheet)), variants)
    )


def key_outcomes(sheet_keys: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the ``status`` and number of updated items for each key from `mark_finished`."""
    counts = matches.groupBy(*SHEET_KEY).agg(count("*").alias("items"))
    is_matched = col("items").isNotNull()
    status = (
        when(col("skipped"), "skipped").when(is_matched, "done").otherwise("not_found")
    )
    return sheet_keys.join(counts, SHEET_KEY, "left").select(
        *SHEET_KEY,
        status.alias("status"),
        "sheet_rows",
        or_zero("items").alias("items_updated"),
        when(is_matched, col("cost")).alias("cost"),
    )


def find_unmatched_rows(valid_costs: DataFrame, variants: DataFrame) -> DataFrame:
    """Return the valid rows that match no inventory item."""
    sku_keys = explode_sku_keys(variants).select(SKU_KEY).distinct()
    return skew_safe_join(valid_costs, sku_keys, SKU_KEY, "left_anti")


def to_sheet_rows(valid_costs: DataFrame) -> DataFrame:
    """Convert normalized rows back to the cost sheet schema for correction and reloading."""
    column_exprs = {
        "style": before_last("style_color", "-"),
        "clrcde": after_last("style_color", "-"),
        "dim": col("dim"),
        "cost": col("written_cost"),
    }
    columns = [column_exprs.get(name, lit("")).alias(name) for name in COST_COLUMNS]
    return valid_costs.select(col("seq").alias("sheet_seq"), *columns, "file_name")


def find_cost_conflicts(matches: DataFrame) -> DataFrame:
    """Return items with conflicting costs within a single file."""
    return (
        matches.groupBy("file_name", "inventory_item_id")
        .agg(
            F.sum("sheet_rows").alias("sheet_rows"),
            count_distinct("dim").alias("dim_count"),
            F.min("min_cost").alias("min_cost"),
            F.max("max_cost").alias("max_cost"),
            max_by("cost", "sheet_seq").alias("winning_cost"),
        )
        .filter(col("min_cost") < col("max_cost"))
    )


def find_uncosted(variants: DataFrame, sheet_keys: DataFrame) -> DataFrame:
    """Return variants whose item matches no key from `deduplicate_by_sheet_key`, with a reason."""
    item_key = ["inventory_item_id"]
    costed = match_items(sheet_keys, variants).select(item_key).distinct()
    uncosted = skew_safe_join(
        get_latest_variants(variants), costed, item_key, "left_anti"
    )
    with_style = uncosted.withColumn("style_color", before_last("sku", "-"))
    styles = (
        sheet_keys.select("style_color")
        .distinct()
        .withColumn("style_listed", lit(True))
    )
    reason = (
        when(~is_not_blank("sku"), "no_sku")
        .when(~_has_three_segments(), "malformed_sku")
        .when(col("style_listed"), "size_not_listed")
        .otherwise("style_not_listed")
    )
    return skew_safe_join(with_style, styles, ["style_color"], "left").select(
        "variant_id", "inventory_item_id", "sku", reason.alias("reason")
    )
