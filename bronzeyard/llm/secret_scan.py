"""Secret scanning that classifies each candidate by how widely it occurs in the corpus.

Regex rules find candidates, then distinct repositories and owners are counted per value hash. A
value shared by many owners is treated as a documentation example, whereas a high-entropy value
with a single owner is probably live. The scan uses only built-in SQL functions, and it shuffles
and stores only hashes, never the raw values.
"""

from dataclasses import dataclass
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_distinct,
    get,
    inline,
    isnull,
    length,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    replace,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from bronzeyard.core.scratch import materialize, workspace
from bronzeyard.core.skew import look_up


@dataclass(frozen=True)
class SecretRule:
    """A regex rule whose match ends with the secret value, captured by group ``value_group``.

    Matches of a base rule are always reported. Other rules produce too many false positives, so
    their matches are reported only if the verdict is ``live`` or ``shared``.
    """

    name: str
    pattern: str
    value_group: int
    min_length: int
    is_base: bool
    value_shape: str = ""


_ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?"""
# Java regex checks enumerated characters with one table lookup, but checks ranges sequentially.
_TOKEN_CHARACTER = f"[{ascii_letters}{digits}+/_-]"
_MIXED_ALPHANUMERIC = "^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])"
SECRET_RULES = (
    SecretRule("assign", _ASSIGNMENT + "([A-Za-z0-9+/_.=-]+)", 2, 6, is_base=True),
    SecretRule("access", "AKIA[A-Z0-9]{16,}", 0, 20, is_base=True),
    SecretRule("hex", "[0-9a-f]{24,}", 0, 24, is_base=True),
    SecretRule("url", r"://[^\s/:@]+:([^\s/:@]+)(?=@)", 1, 6, is_base=False),
    SecretRule(
        "opaque",
        _TOKEN_CHARACTER + "{24,}={0,2}",
        0,
        24,
        is_base=False,
        value_shape=_MIXED_ALPHANUMERIC,
    ),
)
# Every match contains one of these cheap patterns, so most texts can skip the per-rule search.
_PREFILTER_PATTERNS = (
    r"""[:=](?://|(?<=(?i:password|passwd|secret|token|key)["']? ?.|  .))""",
    _TOKEN_CHARACTER + "{20}",
)

# Common placeholders used instead of a real secret.
_PLACEHOLDER = "(?i)example|sample|dummy|changeme|placeholder|your[_-]|xxxxx|123456"
MIN_LIVE_ENTROPY = 2.75
MASK = "[REDACTED]"
_BLOCK_CHARACTERS = 256


def find_secrets(
    documents: DataFrame,
    repository_column: str = "doc_id",
    owner_column: str = "source",
    min_example_owners: int = 3,
    min_example_repositories: int = 5,
) -> DataFrame:
    """Return one row per finding: ``document``, ``kind``, span, ``digest``, ownership and verdict.

    ``start``, ``value_start`` and the exclusive ``end`` are code point offsets. Matches of one kind
    are leftmost and non-overlapping. Ownership is counted by ``repository_column`` and
    ``owner_column``; by default each document is its own repository. The ``verdict`` is the first
    that applies:

    - ``example``: the value has at least ``min_example_owners`` owners and occurs in at least
      ``min_example_repositories`` repositories;
    - ``placeholder``: it has low entropy or matches a known placeholder;
    - ``live``: it has a single owner;
    - ``shared``: it has several owners, but is below the example thresholds.

    Null text is treated as empty. Null counts as one owner and one repository. Rows with the same
    id and text, including null ids, are treated as one document. Empty input yields no findings.
    """
    with workspace(documents.sparkSession) as scratch:
        candidates = scratch.store(
            _find_candidates(documents, repository_column, owner_column)
        )
        ownership = scratch.store(
            candidates.where("is_valid")
            .groupBy("digest")
            .agg(
                count_distinct(struct("owner", "repository")).alias("repositories"),
                count_distinct(struct("owner")).alias("owners"),
            )
        )
        is_example = (col("owners") >= min_example_owners) & (
            col("repositories") >= min_example_repositories
        )
        verdict = (
            when(is_example, "example")
            .when(~col("looks_live"), "placeholder")
            .when(col("owners") == 1, "live")
            .otherwise("shared")
        )
        joined = look_up(
            _with_span_offsets(candidates), ownership, ["digest"], "inner", candidates
        )
        return materialize(
            joined.where(col("is_base") | verdict.isin("live", "shared")).select(
                *("document", "kind", "start", "value_start", "end"),
                *("digest", "repositories", "owners", verdict.alias("verdict")),
            )
        )


def findings_by_document(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Return each input row's ``doc_id`` and ``findings``, sorted by start and then rule order."""
    precedence = array_position(lit([rule.name for rule in SECRET_RULES]), col("kind"))
    finding = struct("start", precedence.alias("precedence"), "kind", "end", "verdict")
    grouped = findings.groupBy("document").agg(
        sort_array(collect_list(finding)).alias("found")
    )
    joined = look_up(documents.select(_document_key()), grouped, ["document"])
    return joined.select(
        "document.doc_id", coalesce("found", array()).alias("findings")
    )


def redact(
    documents: DataFrame, findings: DataFrame, length_column: str = ""
) -> DataFrame:
    """Replace each finding's value in ``text`` with ``MASK``, keeping all rows and columns.

    Overlapping values share one mask. Filter the findings first to exclude some, such as examples.
    Texts that fail the prefilter, including nulls, pass through unchanged without a shuffle. If
    ``length_column`` exists, it is updated to the new length of each masked text.
    """
    preceding_rows = (
        Window.partitionBy("document")
        .orderBy("value_start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_end = col("reach")
    starts_new_mask = prev_end.isNull() | (col("value_start") > prev_end)
    gap_span = struct(
        zeroifnull(prev_end).alias("start"), col("value_start").alias("end")
    )
    masks = (
        findings.withColumn("reach", F.max("end").over(preceding_rows))
        .groupBy("document")
        .agg(
            sort_array(collect_list(when(starts_new_mask, gap_span))).alias(
                "stretches"
            ),
            F.max("end").alias("tail"),
        )
    )

    text = make_valid_utf8(col("row")["text"])
    masked = concat_ws(
        MASK, _extract_spans(text, "stretches"), substr(text, col("tail") + 1)
    )
    masked_row = col("row").withField("text", masked)
    if length_column in documents.columns:
        masked_row = masked_row.withField(length_column, length(masked))
    candidates = documents.where(_may_contain_secret()).select(
        struct("*").alias("row"), _document_key()
    )
    redacted = candidates.join(materialize(masks), "document", "left").select(
        when(isnull("tail"), col("row")).otherwise(masked_row).alias("row")
    )
    return documents.where(~_may_contain_secret()).union(redacted.select("row.*"))


def _extract_spans(text: Column, spans: str) -> Column:
    """Extract the text of each span, in linear time regardless of the number of spans.

    A substring call scans from the start of its input, so spans are read from short blocks.
    """

    def extract(blocks: Column, span: Column) -> Column:
        first, last = (
            (pos / _BLOCK_CHARACTERS).cast("int") for pos in (span.start, span.end)
        )
        context = array_join(
            transform(sequence(first, last), lambda i: get(blocks, i)), ""
        )
        return substr(
            context, span.start % _BLOCK_CHARACTERS + 1, span.end - span.start
        )

    text_blocks = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARACTERS}}}"), 0)
    # Bind the blocks to a lambda argument so the text is split once rather than once per span.
    return transform(
        array(text_blocks), lambda b: transform(spans, lambda s: extract(b, s))
    )[0]


def _document_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("document")


def _may_contain_secret() -> Column:
    has_separator, has_long_token = map(
        coalesce("text", lit("")).rlike, _PREFILTER_PATTERNS
    )
    return has_separator | has_long_token


def _find_candidates(
    documents: DataFrame, repository_column: str, owner_column: str
) -> DataFrame:
    """Return each match with its length and preceding gap length, used to derive its offsets."""

    def match_rule(rule: SecretRule) -> Column:
        pattern = lit(rule.pattern)
        matches = arrays_zip(
            split("text", pattern).alias("gap"),
            regexp_extract_all("text", pattern, 0).alias("whole"),
            regexp_extract_all("text", pattern, rule.value_group).alias("value"),
        )

        def build_candidate(match: Column, index: Column) -> Column:
            is_valid = (length(match.value) >= rule.min_length) & match.value.rlike(
                rule.value_shape
            )
            return struct(
                lit(rule.name).alias("kind"),
                lit(rule.is_base).alias("is_base"),
                index.alias("place"),
                length(match.gap).alias("gap"),
                length(match.whole).alias("length"),
                match.value.alias("value"),
                is_valid.alias("is_valid"),
            )

        return transform(matches, build_candidate)

    value = col("value")
    return (
        documents.where(_may_contain_secret())
        .select(_document_key(), col(repository_column), col(owner_column), "text")
        .toDF("document", "repository", "owner", "text")
        .select(
            "document",
            "repository",
            "owner",
            inline(concat(*map(match_rule, SECRET_RULES))),
        )
        .where(value.isNotNull())
        .withColumns(
            {
                "digest": sha2(value, 256),
                "value_length": length(value),
                "looks_live": (_entropy(value) >= MIN_LIVE_ENTROPY)
                & ~value.rlike(_PLACEHOLDER),
            }
        )
        .drop("value")
    )


def _entropy(value: Column) -> Column:
    """Compute the Shannon entropy in bits per character."""

    def add_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(value, character)) / length(value)
        return acc - probability * log2(probability)

    return aggregate(array_distinct(split(value, "")), lit(0.0), add_term)


def _with_span_offsets(candidates: DataFrame) -> DataFrame:
    match_window = Window.partitionBy("document", "kind").orderBy("place")
    end = F.sum(col("gap") + col("length")).over(match_window)
    return (
        candidates.drop("repository", "owner")
        .distinct()
        .withColumn("end", end)
        .where("is_valid")
        .withColumn("start", col("end") - col("length"))
        .withColumn("value_start", col("end") - col("value_length"))
    )
