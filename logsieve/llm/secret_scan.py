"""Detect credentials and use owner counts to separate likely live secrets from examples.

A key copied from documentation appears under many owners, while a leaked key appears under one.
Each candidate is therefore hashed, and its distinct repositories and owners are counted across the
corpus. These counts also allow reporting high-entropy strings that would be too noisy to flag by
regex alone. Everything uses built-in expressions, and only value hashes are shuffled or stored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    desc,
    inline,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from logsieve.execution import add_optimizer_barrier, materialize
from logsieve.llm.texts import text_or_empty


@dataclass(frozen=True)
class SecretPattern:
    """A detection rule. Capture ``group`` holds the value and must end where the match ends."""

    kind: str
    regex: str
    shortest: int
    group: int = 0


# Matches of these patterns are reported regardless of their verdict.
BASE_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        shortest=8,
        group=2,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}", shortest=16),
    SecretPattern("hex", r"[0-9a-f]{32,}", shortest=32),
)

# Reported only if the value mixes uppercase, lowercase and digits, is classified as live or shared,
# and does not duplicate a base pattern's span.
OWNED_TOKEN_PATTERN = SecretPattern("owned", r"[A-Za-z0-9+_-]{20,}", shortest=20)

# As above, for tokens that contain slashes and do not start in a hostname. A qualifying match
# supersedes the shorter tokens inside it.
OWNED_SLASH_TOKEN_PATTERN = SecretPattern(
    "owned",
    r"(?<![\w+/-])(?=[\w+-]*+/)(?!(?<=\.)[a-z]{2,}+/)[\w+/-]{20,}",
    shortest=20,
)

# A value with slashes is treated as a path if its plain-word segments total at least this many
# letters, or its character class transition ratio is below this one (about 0.6 in random base64).
PATH_LETTERS = 6
RANDOM_TRANSITION_RATIO = 0.25
_PATH_WORD = r"(?<![^/])[A-Z]?[a-z]{3,}+(?![^/])"
_CHAR_CLASS_TRANSITION = r"[a-z](?=[A-Z0-9+])|[A-Z](?=[a-z0-9+])|[0-9](?=[A-Za-z+])"

# Keywords that mark a value as a placeholder.
PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|changeme|redacted|your[_-]|xxxx"
)

# Entropy in bits per character below which a value is likely handwritten rather than generated.
LIVE_ENTROPY_THRESHOLD = 3.0

_PATTERNS = (*BASE_PATTERNS, OWNED_TOKEN_PATTERN, OWNED_SLASH_TOKEN_PATTERN)


def scan_secrets(
    documents: DataFrame, repository: Column, owner: Column, min_example_owners: int = 3
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``findings``, sorted by ``match_start``, then pattern.

    A finding has its ``kind``, the value's ``start`` and exclusive ``end`` in code points, and the
    ``match_start`` of the full match, which for an assignment is the start of the name. It also has
    the value's ``sha256``, the number of ``repositories`` and ``owners`` it appears under, and a
    ``verdict``:

    - ``example``: marked as a placeholder, or found under at least ``min_example_owners`` owners
    - ``weak``: entropy too low for a generated key
    - ``shared``: high entropy, but found under more than one owner
    - ``live``: high entropy and found under one owner, in any number of repositories

    Null text has no findings. All null owners count as one, as do an owner's null repositories.
    Duplicate rows and rows without an id are each reported, but do not inflate owner counts. Other
    columns are ignored. Empty input yields no rows.
    """
    scanned = materialize(_with_candidates(documents, repository, owner))
    spans = materialize(_explode_candidate_spans(scanned))
    ownership_counts = spans.groupBy("sha256").agg(
        count_distinct(struct("owner", "repository")).alias("repositories"),
        count_distinct(struct("owner")).alias("owners"),
    )
    verdict = (
        when(col("is_placeholder") | (col("owners") >= min_example_owners), "example")
        .when(col("entropy") < LIVE_ENTROPY_THRESHOLD, "weak")
        .when(col("owners") > 1, "shared")
        .otherwise("live")
    )
    finding = struct(
        "kind",
        "start",
        "end",
        "sha256",
        "repositories",
        "owners",
        "verdict",
        "match_start",
    ).alias("finding")
    sorted_findings = sort_array(
        collect_list(struct("match_start", "pattern", finding))
    )
    is_base = col("kind") != OWNED_TOKEN_PATTERN.kind
    is_likely_secret = (
        ~is_base & col("is_mixed") & col("verdict").isin("live", "shared")
    )
    span_window = Window.partitionBy("row").orderBy("start", desc("end"))
    preceding_spans = span_window.rowsBetween(Window.unboundedPreceding, -1)
    covered_end = zeroifnull(
        F.max(when(is_likely_secret, col("end"))).over(preceding_spans)
    )
    findings = (
        spans.join(add_optimizer_barrier(ownership_counts), "sha256")
        .withColumn("verdict", verdict)
        .withColumn("is_part", col("end") <= covered_end)
        .filter(is_base | (is_likely_secret & col("is_new") & ~col("is_part")))
        .groupBy("row")
        .agg(sorted_findings["finding"].alias("findings"))
    )
    return (
        scanned.select("row", "doc_id")
        .join(findings, "row", "left")
        .select("doc_id", coalesce("findings", array()).alias("findings"))
    )


def entropy(value: Column) -> Column:
    """Compute the Shannon entropy of a non-empty string, in bits per character."""

    def char_probability(character: Column) -> Column:
        return 1 - length(replace(value, character)) / length(value)

    probabilities = transform(array_distinct(split(value, "")), char_probability)
    return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))


def _looks_like_token(value: Column) -> Column:
    """Return whether a value mixes uppercase, lowercase and digits and is not path-like."""
    n_letters = length(value) - length(regexp_replace(value, _PATH_WORD, ""))
    n_transitions = regexp_count(value, lit(_CHAR_CLASS_TRANSITION))
    is_nonrandom = (n_letters >= PATH_LETTERS) | (
        n_transitions < RANDOM_TRANSITION_RATIO * length(value)
    )
    is_path = value.contains("/") & is_nonrandom
    return value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9]") & ~is_path


def _with_candidates(
    documents: DataFrame, repository: Column, owner: Column
) -> DataFrame:
    """Extract candidates in one pass. Only texts with a match are searched again for the gaps."""
    texts = documents.select(
        "doc_id",
        repository.alias("repository"),
        owner.alias("owner"),
        text_or_empty().alias("text"),
    )
    matches = {
        f"matches_{index}": regexp_extract_all("text", lit(pattern.regex), 0)
        for index, pattern in enumerate(_PATTERNS)
    }
    return texts.withColumns(matches).select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        "repository",
        "owner",
        concat(*map(_extract_candidates, _PATTERNS)).alias("candidates"),
    )


def _extract_candidates(pattern: SecretPattern) -> Column:
    """Build a struct per match; ``advance`` is its end offset from the previous match's end."""
    matches = col(f"matches_{_PATTERNS.index(pattern)}")
    gaps = F.slice(split("text", pattern.regex), 1, size(matches))
    values = transform(
        matches, lambda match: regexp_extract(match, pattern.regex, pattern.group)
    )

    def build_candidate(entry: Column, index: Column) -> Column:
        value = entry["value"]
        return struct(
            lit(_PATTERNS.index(pattern)).alias("pattern"),
            lit(pattern.kind).alias("kind"),
            index.alias("number"),
            (length(entry["gap"]) + length(entry["match"])).alias("advance"),
            length(entry["match"]).alias("match_length"),
            length(value).alias("length"),
            (length(value) >= pattern.shortest).alias("is_long"),
            sha2(value, 256).alias("sha256"),
            entropy(value).alias("entropy"),
            value.rlike(PLACEHOLDER_PATTERN).alias("is_placeholder"),
            _looks_like_token(value).alias("is_mixed"),
        )

    entries = arrays_zip(gaps, matches, values).cast(
        "array<struct<gap:string,match:string,value:string>>"
    )
    return when(size(matches) > 0, transform(entries, build_candidate)).otherwise(
        array()
    )


def _explode_candidate_spans(scanned: DataFrame) -> DataFrame:
    """Explode candidates into rows with offsets. No window partition exceeds one document."""
    match_window = Window.partitionBy("row", "pattern").orderBy("number")
    span_window = Window.partitionBy("row", "start", "end")
    is_first_pattern = col("pattern") == F.min("pattern").over(span_window)
    return (
        scanned.select("row", "repository", "owner", inline("candidates"))
        .repartition("row")
        .withColumn("end", F.sum("advance").over(match_window))
        .filter("is_long")
        .withColumn("start", col("end") - col("length"))
        .withColumn("match_start", col("end") - col("match_length"))
        .withColumn("is_new", is_first_pattern)
    )
