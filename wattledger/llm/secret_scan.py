"""Detect and redact credentials, using a random forest to filter out false positives.

A high-recall regex extracts candidates. A forest trained on labelled findings then scores each one
on its length, character transitions, dictionary word coverage, document path and surrounding words.
The trees are compiled to a single SQL expression, so the whole scan is a projection of built-in
functions that needs no shuffle and runs entirely in the JVM.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm.columns import let, with_struct_fields
from wattledger.session import cached

REDACTED = "[SECRET]"

# Variable and header names that indicate a credential.
CREDENTIAL_WORDS = """
    auth authorization bearer credential credentials key pass passphrase passwd password pwd secret
    token
""".split()

# Keywords that precede random-looking strings that are not credentials.
HARMLESS_WORDS = """
    build checksum commit digest etag hash id integrity md5 order request revision sha1 sha256
    sha512 trace uuid version
""".split()

# Common words in placeholders, identifiers and file names.
DICTIONARY = """
    access account admin application article auth build cache change client code config content
    context data database default demo dummy environ example false fake field file form goes header
    here hidden image index input insert item local login manager name none null number object
    optional page param pass password path placeholder private process public redacted release
    replace report request required response sample secret self server service session settings
    source store string system test text this todo token true type undefined update user value
    variable version with your
""".split()

# Credential prefixes used by well-known services.
ISSUER_PREFIXES = (
    r"A[KS]IA[A-Z\d]{16}|AIza|eyJ|gh[opsur]_|github_pat_|glpat-|[rs]k_live_|xox[abp]-"
)

# Path patterns that suggest dummy credentials and live credentials, respectively.
SAMPLE_PATHS = r"demo|docs?\b|example|fixture|mock|readme|sample|spec\b|test|tutorial"
LIVE_PATHS = r"\.env|conf|credential|deploy|prod|secret|settings"

CANDIDATE = rf"""(?x) (?<![A-Za-z0-9]) (?:
    -----BEGIN\ [A-Z\ ]{{0,20}}PRIVATE\ KEY----- [\w+/=\s]*+
        (?:-----END\ [A-Z\ ]{{0,20}}PRIVATE\ KEY-----)?
  | (?<=[=:"']|[=:]\ )
        (?<=(?i:{"|".join(CREDENTIAL_WORDS)}) ["']? \ {{0,2}} [=:] \ ? ["']?)
        [^\s"',;]{{6,}} (?<![.)])
  | (?<=:) (?<=://[\w.%+-]{{1,64}}:) [^\s/@]{{4,}}+ (?=@)
  | (?<![_+/-]) (?=[\w+/-]{{20}}) (?=[A-Za-z_+/-]*+\d|{ISSUER_PREFIXES})
        [\w+/-]++ (?:\.[\w-]{{16,}}+){{0,2}} ={{0,2}}
)"""

_CONTEXT_CHARS = 32
_LENGTHS_PER_BLOCK = 256


@dataclass(frozen=True)
class SecretForest:
    """A random forest stored as nested (feature, threshold, left, right) tuples with 0/1 leaves."""

    trees: list
    dictionary: Sequence[str]

    def score(self, finding: Column, path: Column) -> Column:
        """Return the fraction of trees that classify a finding as a secret."""

        def average_votes(features: Column) -> Column:
            votes = F.array(*(_predict_tree(tree, features) for tree in self.trees))
            return _total(votes) / len(self.trees)

        return let(_extract_features(finding, path, self.dictionary), average_votes)


def find_candidates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    path_column: str = "source",
) -> DataFrame:
    """Return one row per candidate to label: id, `path`, `start`, `candidate`, `before`, `after`."""
    candidates = F.inline(_extract_candidates(F.col(text_column)))
    return documents.select(
        id_column, F.col(path_column).alias("path"), candidates
    ).drop("gap")


def train_forest(
    findings: DataFrame,
    num_trees: int = 15,
    max_depth: int = 9,
    dictionary: Sequence[str] = DICTIONARY,
) -> SecretForest:
    """Train a random forest on `find_candidates` rows labelled with a boolean `is_secret`.

    Rows missing a candidate or label are ignored; raises `ValueError` if none remain. A null path
    or context is treated as empty.
    """
    features = _extract_features(
        F.struct("candidate", "before", "after"), F.col("path"), dictionary
    )
    examples = findings.filter("candidate != '' AND is_secret IS NOT NULL").select(
        array_to_vector(features).alias("features"),
        F.expr("double(is_secret) AS label"),
    )
    if examples.isEmpty():
        raise ValueError("there are no labelled findings to learn from")
    classifier = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        minInstancesPerNode=5,
        featureSubsetStrategy="0.5",
        seed=0,
    )
    with cached(examples):
        debug_string = classifier.fit(examples).toDebugString
    trees = [
        _parse_tree(iter(part.splitlines()[1:]))
        for part in debug_string.split("  Tree ")[1:]
    ]
    return SecretForest(trees, dictionary)


def redact_secrets(
    documents: DataFrame,
    forest: SecretForest,
    threshold: float = 0.5,
    text_column: str = "text",
    path_column: str = "source",
) -> DataFrame:
    """Replace each candidate that scores at least `threshold` with `REDACTED`.

    Adds `n_candidates` and a `secrets` array with the `start` (zero-based character offset in the
    original text), `length` and `score` of each redacted span. Candidates never overlap; the
    leftmost match takes precedence. Texts are scanned without truncation. Null or empty texts are
    unchanged and have no candidates, and a null path is treated as empty. Rows are scanned
    independently, so duplicate rows get the same result and empty input produces empty output.
    """
    text = F.col(text_column)

    def add_score(finding: Column) -> Column:
        return finding.withField("score", forest.score(finding, F.col(path_column)))

    def render_segment(finding: Column) -> Column:
        replacement = F.when(finding["score"] >= threshold, REDACTED).otherwise(
            finding["candidate"]
        )
        return F.concat(replacement, finding["gap"])

    def to_span(finding: Column) -> Column:
        length = F.length(finding["candidate"]).alias("length")
        return F.struct(
            finding["start"].alias("start"), length, finding["score"].alias("score")
        )

    def build_result(findings: Column) -> Column:
        secrets = F.filter(findings, lambda finding: finding["score"] >= threshold)
        prefix = F.left(text, findings[0]["start"])
        redacted = F.concat(
            prefix, F.array_join(F.transform(findings, render_segment), "")
        )
        return F.struct(
            F.when(F.size(secrets) > 0, redacted).otherwise(text).alias(text_column),
            F.size(findings).alias("n_candidates"),
            F.transform(secrets, to_span).alias("secrets"),
        )

    return with_struct_fields(
        documents, let(F.transform(_extract_candidates(text), add_score), build_result)
    )


def _extract_candidates(text: Column) -> Column:
    """Return an array of candidates, each with its `start`, context, and `gap` text to the next."""
    non_null_text = F.coalesce(text, F.lit(""))

    def build_findings(matches: Column, gaps: Column) -> Column:
        def build_finding(end: Column, i: Column) -> Column:
            return F.struct(
                (end - F.length(matches[i])).alias("start"),
                matches[i].alias("candidate"),
                F.substring_index(
                    F.right(gaps[i], F.lit(_CONTEXT_CHARS)), "\n", -1
                ).alias("before"),
                F.substring_index(
                    F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)), "\n", 1
                ).alias("after"),
                gaps[i + 1].alias("gap"),
            )

        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(let(segment_lengths, _running_totals), build_finding)

    def add_context(matches: Column) -> Column:
        gaps = F.when(F.size(matches) > 0, F.split(non_null_text, CANDIDATE))
        return let(gaps, lambda bound_gaps: build_findings(matches, bound_gaps))

    return let(F.regexp_extract_all(non_null_text, F.lit(CANDIDATE), 0), add_context)


def _running_totals(lengths: Column) -> Column:
    """Compute prefix sums, summing blocks first to avoid quadratic cost on texts with many keys."""
    block_size = _LENGTHS_PER_BLOCK
    block_starts = F.sequence(F.lit(1), F.size(lengths) + 1, F.lit(block_size))

    def compute_prefix_sums(totals: Column) -> Column:
        def prefix_sum_at(_: Column, i: Column) -> Column:
            preceding_total = _total(F.slice(totals, 1, (i / block_size).cast("int")))
            return preceding_total + _total(
                F.slice(lengths, i - i % block_size + 1, i % block_size + 1)
            )

        return F.transform(lengths, prefix_sum_at)

    block_totals = F.transform(
        block_starts, lambda start: _total(F.slice(lengths, start, block_size))
    )
    return let(block_totals, compute_prefix_sums)


def _total(numbers: Column) -> Column:
    return F.reduce(numbers, F.lit(0), lambda acc, x: acc + x)


def _extract_features(
    finding: Column, path: Column, dictionary: Sequence[str]
) -> Column:
    """Build the numeric feature array used to classify a finding."""
    candidate = finding["candidate"]
    before = finding["before"]
    after = finding["after"]
    length = F.length(candidate)

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(candidate, F.lit(pattern)) / length

    def has_match(column: Column, pattern: str) -> Column:
        return column.rlike(pattern).eqNullSafe(True)

    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )
    harmless_pattern = "|".join(HARMLESS_WORDS)
    features = [
        length,
        match_rate(r"[A-Za-z](?=\d)|\d(?=[A-Za-z])"),
        match_rate(r"[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        match_rate(r"[^\W_](?=[\W_])|[\W_](?=[^\W_])"),
        match_rate(r"(.)(?=\1)"),
        match_rate(r"\d"),
        1
        - F.length(F.regexp_replace(candidate, f"(?i){dictionary_pattern}", ""))
        / length,
        has_match(candidate, f"^(?:{ISSUER_PREFIXES}|-----BEGIN)"),
        has_match(path, f"(?i){SAMPLE_PATHS}"),
        has_match(path, f"(?i){LIVE_PATHS}"),
        has_match(before, rf"(?i)(?:{'|'.join(CREDENTIAL_WORDS)})\W{{0,5}}$|://\S+:$"),
        has_match(before, rf"(?i)(?<![a-z])(?:{harmless_pattern})\W{{1,5}}$"),
        has_match(after, r"(?i)\b(?:dummy|example|fake|placeholder|sample)\b"),
    ]
    return F.array(*(feature.cast("double") for feature in features))


def _parse_tree(lines: Iterator[str]) -> tuple | int:
    """Parse a tree from MLlib's debug string: `If (feature 3 <= 0.5)`, left, `Else`, right."""
    tokens = next(lines).strip(" )").split()
    if tokens[0] == "Predict:":
        return int(float(tokens[1]))
    left = _parse_tree(lines)
    _ = next(lines)
    right = _parse_tree(lines)
    return left if left == right else (int(tokens[2]), float(tokens[4]), left, right)


def _predict_tree(tree: tuple | int, features: Column) -> Column:
    if isinstance(tree, int):
        return F.lit(tree)
    feature_index, threshold, left, right = tree
    condition = features[feature_index] <= threshold
    return F.when(condition, _predict_tree(left, features)).otherwise(
        _predict_tree(right, features)
    )
