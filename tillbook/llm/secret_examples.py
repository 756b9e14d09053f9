"""Synthetic labelled findings to bootstrap the secret classifier when no triaged data exists.

All values are randomly generated or built from dictionary words. None is a real credential.
"""

import random
import string
import uuid
from collections.abc import Set

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm.secret_candidates import find_candidates

FINDINGS_SCHEMA = "text string, start int, end int, path string, is_secret boolean"

_HEX = "0123456789abcdef"
_BASE32 = string.ascii_uppercase + "234567"
_BASE62 = string.ascii_letters + string.digits
_BASE64 = _BASE62 + "+/"

# The prefix, alphabet and length of keys in well-known formats.
_KEY_FORMATS = (
    ("AIza", _BASE62 + "-_", 35),
    ("AKIA", _BASE32, 16),
    ("ghp_", _BASE62, 36),
    ("glpat-", _BASE62, 20),
    ("hf_", _BASE62, 34),
    ("sk-", _BASE62, 48),
    ("sk_live_", _BASE62, 24),
    ("xoxb-", _BASE62 + string.digits * 4 + "---", 48),
)
_SECRET_NAMES = (
    "access_token api_key apiKey auth aws_secret_access_key client_secret credentials db_password"
    " key passwd password private_key pwd secret secretKey token"
).split()
_PASSWORD_NAMES = (
    "adminPassword db.password db_pass db_password DB_PASSWORD passphrase passwd password Password"
    " PGPASSWORD pwd"
).split()
# Words that indicate a credential in configuration but are also common in prose.
_AMBIGUOUS_NAMES = "credentials key Key keys pass secret Secret secrets token".split()
_IDENTIFIER_NAMES = (
    "build cache_key checksum commit digest etag fingerprint hash id integrity md5 public_key ref"
    " request_id revision serial sha1 sha256 traceId uuid"
).split()
_ASSIGNMENT_TEMPLATES = (
    '{} = "{}"',
    "{}='{}'",
    "{}={}",
    "{} = {}",
    "{}: {}",
    "{}: {}.",
    '"{}": "{}",',
    "connect({}={})",
    "https://example.org/v1?{}={}&page=2",
)
_QUOTED_TEMPLATES = (
    '{} = "{}"',
    "{}='{}'",
    '{}: "{}"',
    '"{}": "{}",',
    "{} => '{}'",
    '--{} "{}"',
    "<{0}>{1}</{0}>",
    '<add key="{}" value="{}"/>',
    'config["{}"] = "{}"',
)
_OPTION_TEMPLATES = ("--{} {}", "--{}={}", "-{} {}", "Server=db;{}={};Port=1")
_MESSAGE_TEMPLATES = (
    "Enter your {}",
    "Please enter the {} again",
    "The {} is incorrect.",
    "Forgot your {}?",
    "{} is required",
    "{} must be at least 8 characters",
    "Invalid {}",
    "Reset {}",
    "New {}",
)
_MENTION_TEMPLATES = ("{} {}", "the {} is {}")
_PROSE_TEMPLATES = ("{}: {}", "{}: {}", "the {} is {}", "the --{} {}")
_PLACEHOLDERS = (
    "********",
    "0123456789abcdef0123456789abcdef",
    "[SECRET]",
    "abcdefghijklmnopqrstuvwxyz123456",
    "changeme",
    "placeholder",
    "REDACTED",
    "your_api_key_here",
    "YOUR-TOKEN-HERE",
)
_REFERENCE_TEMPLATES = (
    "${%s}",
    "$%s",
    "<%s>",
    "{{%s}}",
    "settings.%s",
    "get_%s()",
    "os.environ[%s]",
)
_NEUTRAL_PATHS = (
    "",
    "",
    "",
    "web",
    "notes.txt",
    "src/client.py",
    "https://example.org/post",
)
_SECRET_PATHS = (".env", "config/settings.yml", "deploy/prod.json")
_BENIGN_PATHS = (
    "docs/readme.md",
    "tests/fixtures.py",
    "package-lock.json",
    "vendor/app.min.js",
)


class _ExampleGenerator(random.Random):
    """Generates random secret and non-secret values with their surrounding text."""

    words: list[str]

    def noise(self, alphabet: str, *lengths: int) -> str:
        return "".join(self.choices(alphabet, k=self.choice(lengths)))

    def phrase(self, min_words: int, max_words: int) -> list[str]:
        return self.choices(self.words, k=self.randint(min_words, max_words))

    def random_token(self) -> str:
        alphabet = self.choice((_HEX, _HEX, _BASE62, _BASE64))
        return self.noise(alphabet, 20, 24, 32, 40, 48, 64, 88)

    def password(self) -> str:
        return self.noise(
            _BASE62 + self.choice(("", "!#%*", "!#$%*+,;?@^_~" * 2)), *range(8, 25)
        )

    def passphrase(self) -> str:
        return self.choice((str.capitalize, str.lower, str.lower))(
            " ".join(self.phrase(3, 7))
        )

    def numbered_word(self) -> str:
        digits = self.noise(string.digits, 1, 2, 4)
        words = self.choice((str.capitalize, str.lower))("".join(self.phrase(1, 2)))
        return words + digits + self.noise("!#*", 0, 1)

    def formatted_key(self) -> str:
        prefix, alphabet, length = self.choice(_KEY_FORMATS)
        return prefix + self.noise(alphabet, length)

    def web_token(self) -> str:
        return "eyJ" + ".".join(self.noise(_BASE62, 33, 43, 90) for _ in range(3))

    def private_key(self) -> str:
        pem_label = self.choice(("", "EC ", "OPENSSH ", "RSA ")) + "PRIVATE KEY"
        lines = [self.noise(_BASE64, 64) for _ in range(self.randint(1, 25))]
        return "\n".join(
            [f"-----BEGIN {pem_label}-----", *lines, f"-----END {pem_label}-----"]
        )

    def stand_in(self) -> str:
        prefix, _, length = self.choice(_KEY_FORMATS)
        name = "_".join(self.phrase(1, 3))
        return self.choice(
            (
                self.choice(_PLACEHOLDERS),
                self.choice(_REFERENCE_TEMPLATES) % self.choice((name, name.upper())),
                self.choice(("", prefix)) + self.choice("xX0") * length,
                self.formatted_key()[:-7] + "EXAMPLE",
                name,
            )
        )

    def long_name(self) -> str:
        """Generate an identifier, slug or path, sometimes reversing words to mimic foreign text."""
        parts = self.phrase(3, 8)
        if self.random() < 0.4:
            parts = [part[::-1] for part in parts]
        if self.random() < 0.5:
            parts.insert(
                self.randint(0, len(parts)), self.noise(string.digits, 1, 2, 4, 6, 8)
            )
        separator = self.choice(("", "_", "-", "/"))
        return separator.join(
            part if separator else part.capitalize() for part in parts
        )

    def filler(self) -> str:
        return self.choice(
            (
                self.noise(string.digits, 20, 22, 30),
                self.choice("-_+/") * self.randint(20, 80),
                str(uuid.UUID(int=self.getrandbits(128))),
                self.noise(_HEX, 32, 40, 64),
                self.noise(_BASE64, 120, 400, 2000),
            )
        )

    def named(self, names: list[str], templates: tuple[str, ...]) -> str:
        return self.choice(templates).format(self.choice(names), "%s")

    def password_name(self) -> str:
        """Generate a password field name, sometimes suffixed to distance keyword from value."""
        suffix_words = self.phrase(1, 12) if self.random() < 0.2 else []
        return "_".join([self.choice(_PASSWORD_NAMES), *suffix_words])

    def message(self) -> str:
        return self.choice(_MESSAGE_TEMPLATES).format(
            self.choice(("password", "token", *self.phrase(2, 2)))
        )

    def word(self) -> str:
        joined = "-".join(self.phrase(1, self.choice((1, 1, 2))))
        return self.choice((str.capitalize, str.lower))(joined) + self.noise(
            ".!?)", 0, 0, 1
        )

    def secret(self) -> tuple[str, str]:
        secret_template = self.named(
            _SECRET_NAMES, _ASSIGNMENT_TEMPLATES + _QUOTED_TEMPLATES + _OPTION_TEMPLATES
        )
        password_template = self.named(
            [self.password_name()],
            _ASSIGNMENT_TEMPLATES + _QUOTED_TEMPLATES + _OPTION_TEMPLATES,
        )
        quoted_template = self.named(_SECRET_NAMES, _QUOTED_TEMPLATES)
        generic_template = self.choice(
            (secret_template, "%s", "%s", "Authorization: Bearer %s", "key_id = %s")
        )
        template, generate_value = self.choice(
            (
                (secret_template, self.random_token),
                (secret_template, self.random_token),
                (secret_template, self.password),
                (password_template, self.choice((self.password, self.random_token))),
                (
                    self.choice(
                        (password_template, password_template, quoted_template)
                    ),
                    self.numbered_word,
                ),
                (
                    self.named([*_PASSWORD_NAMES, "secret"], _QUOTED_TEMPLATES),
                    self.passphrase,
                ),
                ("my password is %s", self.choice((self.password, self.numbered_word))),
                (
                    self.named([*_SECRET_NAMES, "Bearer"], _MENTION_TEMPLATES),
                    self.random_token,
                ),
                ("postgres://app:%s@db.example.org/app", self.password),
                ("ftp://me:%s@example.org", self.numbered_word),
                (generic_template, self.formatted_key),
                (generic_template, self.formatted_key),
                (generic_template, self.choice((self.web_token, self.private_key))),
            )
        )
        return template, generate_value()

    def look_alike(self) -> tuple[str, str]:
        secret_template = self.named(
            _SECRET_NAMES, _ASSIGNMENT_TEMPLATES + _QUOTED_TEMPLATES + _OPTION_TEMPLATES
        )
        identifier_template = self.named(
            _IDENTIFIER_NAMES, _ASSIGNMENT_TEMPLATES + _MENTION_TEMPLATES
        )
        template, generate_value = self.choice(
            (
                (secret_template, self.stand_in),
                (
                    self.choice((secret_template, "%s", "https://user:%s@example.org")),
                    self.stand_in,
                ),
                (identifier_template, self.random_token),
                (identifier_template, self.random_token),
                (
                    self.choice((secret_template, "%s", "https://example.%s")),
                    self.long_name,
                ),
                (self.choice((identifier_template, "%s", "%s")), self.filler),
                (self.named(_AMBIGUOUS_NAMES, ("{}: {}",)), self.numbered_word),
                (
                    self.named(_AMBIGUOUS_NAMES + _SECRET_NAMES, _PROSE_TEMPLATES),
                    self.word,
                ),
                (
                    self.named(
                        [self.password_name(), "token_error"], _QUOTED_TEMPLATES
                    ),
                    self.message,
                ),
                (
                    self.named(["key", "Key", "sort_key", "tokens"], _QUOTED_TEMPLATES),
                    self.passphrase,
                ),
            )
        )
        return template, generate_value()

    def finding(self, is_secret: bool) -> tuple[str, int, int, str, bool]:
        template, value = self.secret() if is_secret else self.look_alike()
        before, after = " ".join(
            [*self.phrase(0, 6), template, *self.phrase(0, 6)]
        ).split("%s")
        text = before + value + after
        if self.random() < 0.15 and set(value) <= set(
            _HEX + string.ascii_lowercase + "_"
        ):
            text = text.upper()
        correlated_paths = (
            _SECRET_PATHS if is_secret == (self.random() < 0.8) else _BENIGN_PATHS
        )
        path = self.choice(_NEUTRAL_PATHS + correlated_paths)
        # Use the span the scanner would detect, which may include adjacent punctuation.
        start, end = len(before), len(before) + len(value)
        enclosing_spans = (
            span
            for _, *span in find_candidates(text)
            if span[0] <= start and end <= span[1]
        )
        return text, *next(enclosing_spans, (start, end)), path, is_secret


def generate_synthetic_findings(
    spark: SparkSession, dictionary: Set[str], count: int = 12_000, seed: int = 0
) -> DataFrame:
    """Generate findings, half secrets and half hard negatives, deterministically from ``seed``."""
    generator = _ExampleGenerator(seed)
    generator.words = sorted(dictionary)
    columns = zip(*(generator.finding(i % 2 == 0) for i in range(count)), strict=True)
    # Unlike a list of rows, an Arrow table avoids starting extra Python workers on the executors.
    arrow_schema = to_arrow_schema(StructType.fromDDL(FINDINGS_SCHEMA))
    return spark.createDataFrame(
        pa.table(list(map(list, columns)), schema=arrow_schema)
    )
