"""Synthetic labelled findings to train the secret scanner until reviewed findings are available.

Each template below combines value formats with the text that precedes them and the file paths they
appear in. All values are derived from hashes of the row number, so none is a working credential.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wattledger.llm.secret_scan import DICTIONARY

# Value formats, as SQL expressions over the random columns in `generate_synthetic_findings`.
_HEX = [
    "left(hex, 16 + size)",
    "left(hex, 32)",
    "left(hex, 40)",
    "upper(left(hex, 40))",
]
_SHORT_RANDOM = ["left(hex, 12 + size % 10)", "left(mixed, 10 + size % 10)"]
_MIXED = ["left(mixed, 24 + size)", "left(base64, 40)", "concat(left(base64, 43), '=')"]
_PROVIDER_TOKENS = [
    "concat('AKIA', upper(left(mixed, 16)))",
    "concat('AKIA', upper(left(letters, 16)))",
    "concat('AIza', left(mixed, 35))",
    "concat('ghp_', left(mixed, 36))",
    "concat('sk_live_', left(mixed, 24))",
    "concat('xoxb-', left(digits, 12), '-', left(mixed, 24))",
    "concat('eyJ', left(mixed, 33), '.eyJ', right(mixed, 40), '.', left(reverse(mixed), 43))",
    "concat('-----BEGIN PRIVATE KEY-----', repeat(mixed, 1 + size), '-----END PRIVATE KEY-----')",
]
_HUMAN_PASSWORDS = [
    "concat(initcap(left(letters, 6 + size % 4)), left(digits, 1 + size % 4), '!')",
    "concat(lower(left(letters, 6 + size % 4)), left(digits, 1 + size % 3))",
]
_PLACEHOLDERS = [
    "concat(word, other)",
    "concat('your_', word, '_here')",
    "concat('<', word, '-', other, '>')",
    "concat('$', '{', upper(word), '_', upper(other), '}')",
    "concat(word, '.', other, '.', third)",
    "concat(word, initcap(other), initcap(third))",
    "lower(left(letters, 6 + size % 6))",
    "initcap(left(letters, 6 + size % 6))",
    "repeat('x', 6 + size)",
    "repeat('*', 6 + size)",
    "repeat('0', 6 + size)",
    "concat('ghp_', repeat('x', 36))",
    "concat('AKIA', repeat('X', 16))",
]
_IDENTIFIERS = [
    "concat_ws('_', word, other, third, left(digits, 4))",
    "concat(word, initcap(other), initcap(third), 'V', left(digits, 1))",
    "concat_ws('/', 'com', left(digits, 4), word, concat_ws('-', other, third))",
    "lower(concat_ws('-', left(letters, 8), right(letters, 9), left(digits, 4)))",
    "lower(concat(left(letters, 18 + size % 9), left(digits, 2)))",
    "left(repeat(digits, 2), 20 + size % 12)",
]
_UUID = ["regexp_replace(left(hex, 32), '(.{8})(.{4})(.{4})(.{4})', '$1-$2-$3-$4-')"]

# Text that precedes a candidate value.
_CREDENTIAL_PREFIXES = [
    "password=",
    'token = "',
    "api_key: ",
    '"secret": "',
    "export DB_PASS=",
    "Bearer ",
]
_CREDENTIAL_PREFIXES += ["postgres://app:", 'PASSWORD = "', "client_secret="]
_HARMLESS_PREFIXES = [
    "commit ",
    "sha256:",
    'checksum = "',
    "request id: ",
    '"etag": "',
    "trace_id=",
]
_PROSE_PREFIXES = ["", "see ", "as shown in ", "and then ", "url = ", "(", "value: "]

_SAMPLE_PATHS = [
    "docs/setup.md",
    "tests/test_login.py",
    "examples/client.js",
    "README.md",
]
_OTHER_PATHS = ["", "", "crawl", "src/app.py", "notes.txt", ".env", "deploy/prod.yaml"]
_ALL_PATHS = _SAMPLE_PATHS + _OTHER_PATHS
_ALL_SUFFIXES = ["", '"', " and more", ";", '",', " is used here"]


class _FindingTemplate(NamedTuple):
    is_secret: bool
    values: Sequence[str]
    before: Sequence[str]
    paths: Sequence[str] = _ALL_PATHS
    after: Sequence[str] = _ALL_SUFFIXES


_FINDING_TEMPLATES = [
    _FindingTemplate(True, _HEX + _SHORT_RANDOM, _CREDENTIAL_PREFIXES),
    _FindingTemplate(True, _MIXED + _SHORT_RANDOM + _UUID, _CREDENTIAL_PREFIXES),
    _FindingTemplate(
        True,
        _PROVIDER_TOKENS,
        _CREDENTIAL_PREFIXES + _PROSE_PREFIXES + _HARMLESS_PREFIXES,
    ),
    _FindingTemplate(True, _PROVIDER_TOKENS + _MIXED, _PROSE_PREFIXES),
    _FindingTemplate(True, _HUMAN_PASSWORDS, _CREDENTIAL_PREFIXES, _OTHER_PATHS),
    _FindingTemplate(False, _HUMAN_PASSWORDS, _CREDENTIAL_PREFIXES, _SAMPLE_PATHS),
    _FindingTemplate(
        False,
        _HUMAN_PASSWORDS,
        _CREDENTIAL_PREFIXES,
        after=[" # example", '" (placeholder)', " is a dummy"],
    ),
    _FindingTemplate(False, _PLACEHOLDERS, _CREDENTIAL_PREFIXES),
    _FindingTemplate(False, _PLACEHOLDERS, _CREDENTIAL_PREFIXES + _PROSE_PREFIXES),
    _FindingTemplate(False, _HEX + _MIXED + _UUID + _IDENTIFIERS, _HARMLESS_PREFIXES),
    _FindingTemplate(False, _HEX + _UUID + _IDENTIFIERS, _PROSE_PREFIXES),
]


def generate_synthetic_findings(
    spark: SparkSession, count: int = 6_000, seed: int = 0
) -> DataFrame:
    """Generate `count` findings with `candidate`, `before`, `after`, `path` and `is_secret`."""

    def choose_expr_sql(salt: str, choices: Sequence[str]) -> str:
        return (
            f"elt(1 + pmod(hash(hex, '{salt}'), {len(choices)}), {', '.join(choices)})"
        )

    def choose_literal_sql(alias: str, choices: Sequence[str]) -> str:
        literals = ", ".join(f"'{choice}'" for choice in choices)
        return (
            f"array({literals})[pmod(hash(hex, '{alias}'), {len(choices)})] AS {alias}"
        )

    def build_finding_sql(template: _FindingTemplate) -> str:
        return f"""struct(
            {choose_expr_sql("value", template.values)} AS candidate, {choose_literal_sql("before", template.before)},
            {choose_literal_sql("after", template.after)}, {choose_literal_sql("path", template.paths)},
            {template.is_secret} AS is_secret
        )"""

    when_clauses = " ".join(
        f"WHEN {i} THEN {build_finding_sql(template)}"
        for i, template in enumerate(_FINDING_TEMPLATES)
    )
    return (
        spark.range(count, numPartitions=4)
        .selectExpr("id", f"sha2(concat({seed}, ':', id), 512) AS hex")
        .selectExpr("*", "base64(unhex(left(hex, 114))) AS base64")
        .selectExpr(
            "*",
            "pmod(hash(hex), 40) AS size",
            "translate(base64, '+/', '') AS mixed",
            "translate(base64, '+/0123456789', '') AS letters",
            "translate(hex, 'abcdef', '') AS digits",
            *(
                choose_literal_sql(name, DICTIONARY)
                for name in ("word", "other", "third")
            ),
        )
        .selectExpr(
            f"inline(array(CASE id % {len(_FINDING_TEMPLATES)} {when_clauses} END))"
        )
    )
