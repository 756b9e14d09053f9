"""Recognising licences by their sentences (German et al., 2010), in plain DataFrame terms.

The legal sentences of a text are normalised and mapped to the identifiers of known sentences.
Ordered rules then rewrite runs of identifiers into licences. The same sentences in another
order, or with a clause more, are thus another licence or none.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    regexp_substr,
    replace,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from tillbook.llm.columns import let
from tillbook.llm.license_rules import (
    CATEGORIES,
    NEGATED_GRANT_TOKEN,
    NEGATED_GRANT_PATTERN,
    OBLIGATION_STEMS,
    LEGAL_STEMS,
    EXPLICIT_LEGAL_STEMS,
    QUALIFIER_RULES,
    ALL_RIGHTS_RESERVED_RULE,
    RULES,
    SENTENCE_PATTERNS,
    UNKNOWN_CLAUSE_PATTERN,
)

# A full stop that is neither inside a word or number nor that of "v. 2", a blank line, or the line
# break before a "License:" field.
SENTENCE_END_PATTERN = r"(?<!\bv)\.(?![a-z0-9])|\n[ \t\r]*\n|\n(?=\W{0,8}licen[cs]e:)"


def _extract_legal_sentences(lowered: Column) -> Column:
    def having(stems: str) -> Column:
        return F.filter(
            split(lowered, SENTENCE_END_PATTERN), lambda each: each.rlike(stems)
        )

    wide = when(
        lowered.rlike(EXPLICIT_LEGAL_STEMS), having(f"{LEGAL_STEMS}|{OBLIGATION_STEMS}")
    )
    sentences = wide.otherwise(having(LEGAL_STEMS))
    return when(lowered.rlike(LEGAL_STEMS), sentences).otherwise(array())


def _normalize_sentence(sentence: Column) -> Column:
    words = trim(regexp_replace(sentence, "[^a-z0-9]+", " "))
    one_spelling = replace(words, lit("licenc"), lit("licens"))
    return regexp_replace(one_spelling, NEGATED_GRANT_PATTERN, NEGATED_GRANT_TOKEN)


def _match_sentence_ids(sentence: Column) -> Column:
    """The known sentences that a normalised one says, by where they end and then by name."""

    def place(name: str, pattern: str) -> Column:
        whole_words = lit(rf"\b(?:{pattern})\b")
        size = length(regexp_substr(sentence, whole_words))
        end = size + regexp_instr(sentence, whole_words)
        return struct(end.alias("end"), lit(name).alias("name"))

    places = array(*itertools.starmap(place, SENTENCE_PATTERNS.items()))
    known = sort_array(F.filter(places, lambda each: each["end"].isNotNull()))["name"]
    unknown = when(sentence.rlike(UNKNOWN_CLAUSE_PATTERN), lit(["unknown"])).otherwise(
        array()
    )
    return let(known, lambda names: when(F.size(names) > 0, names).otherwise(unknown))


def _build_id_sequence(sentences: Column) -> Column:
    """All identifiers as ``<name>`` marks, with a full stop between those of two sentences."""
    marked = transform(
        F.filter(
            transform(sentences, _match_sentence_ids), lambda names: F.size(names) > 0
        ),
        lambda names: concat(lit("<"), array_join(names, "><"), lit(">")),
    )
    return array_join(marked, ".")


def _match_licenses(sequence: Column) -> Column:
    """Replace each rule's run of identifiers by its licence in turn, and list those."""

    def listed(rewritten: Column) -> Column:
        *qualified, reserved = (
            when(rewritten.contains(f"<{rule.sentences}>"), rule.license)
            for rule in (*QUALIFIER_RULES, ALL_RIGHTS_RESERVED_RULE)
        )
        names = regexp_extract_all(rewritten, lit(r"\[(.*?)\]"), 1)
        added = when(rewritten.contains("["), array(*qualified)).otherwise(
            array(reserved)
        )
        return array_distinct(array_compact(concat(names, added)))

    rewrites = lit([[rule.pattern(), f"[{rule.license}]"] for rule in RULES])
    licenses = aggregate(
        rewrites,
        sequence,
        lambda so_far, rule: regexp_replace(so_far, rule[0], rule[1]),
        listed,
    )
    return when(sequence != "", licenses).otherwise(array())


def _get_strictest_category(licenses: Column) -> Column:
    ranks = {
        rule.license: CATEGORIES.index(rule.category)
        for rule in (*RULES, ALL_RIGHTS_RESERVED_RULE)
    }
    rank_of = map_from_arrays(lit(list(ranks)), lit(list(ranks.values())))
    strictest = array_max(transform(licenses, lambda name: rank_of[name]))
    return get(lit(list(CATEGORIES)), coalesce(strictest, lit(0)))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Add ``sentence_ids``, ``licenses`` and ``license_category`` for each whole text.

    Licences are listed once each, in the order of the text, by their SPDX names where the text
    is specific enough. The category is that of the most restrictive one. Merely mentioning or
    denying a licence grants none. In doubt the result is never permissive: an unknown licence, an
    unknown clause among known ones and a denial beside a grant all list ``Unknown``, and a ban on
    some use beside one lists ``Restricted-Use``. Identifiers that end at one place go by name.

    A null or empty text, like any without a licence, has empty lists and the category ``none``.
    Nothing is shuffled.

    Every row comes back, repeats too, with its columns but those replaced; no rows give none.
    """
    sentences = let(lower("text"), _extract_legal_sentences)
    sequence = col("sentence_ids")
    identified = {
        "sentence_ids": regexp_extract_all(sequence, lit("<(.*?)>"), 1),
        "licenses": _match_licenses(sequence),
    }
    return (
        docs.drop("sentence_ids", "licenses", "license_category")
        .withColumn(
            "sentence_ids",
            _build_id_sequence(transform(sentences, _normalize_sentence)),
        )
        .withColumns(identified)
        .withColumn("license_category", _get_strictest_category(col("licenses")))
    )
