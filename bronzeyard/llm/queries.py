"""Queries that run each operator on a full table in a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    xxhash64,
)

from bronzeyard.core.scratch import materialize
from bronzeyard.llm import mixing, packing, quality, secret_scan, simhash, token_counts
from bronzeyard.llm.batches import encode_utf8
from bronzeyard.llm.embedding_dedup import near_duplicate_vectors
from bronzeyard.llm.sharding import assign_shards
from bronzeyard.llm.substring_dedup import remove_duplicate_substrings
from bronzeyard.llm.tokens import tokenizer_file
from bronzeyard.llm.top_k import quantize, top_k

TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 1024
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
SOURCE_WEIGHTS, MAX_EPOCHS = (5, 2, 1), 3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the holdout set: the third of all ids excluded from training."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").where(~is_held_out())


def production_mix(documents: DataFrame) -> mixing.MixPlan:
    """Plan a corpus-sized mix, assigning ``SOURCE_WEIGHTS`` to the sources round-robin."""
    return mixing.plan_mix(
        documents, mixing.cyclic_weights(documents, SOURCE_WEIGHTS), MAX_EPOCHS
    )


def packing_assignments(documents: DataFrame) -> DataFrame:
    """Return each document chunk's packing assignment, with a checksum instead of token ids."""
    chunks = packing.chunk_documents(
        documents, tokenizer_file(TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return packing.pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base finding counts and digest, plus all spans and verdicts."""
    documents = read_table(spark, data_dir, "documents")
    doc_findings = secret_scan.findings_by_document(
        documents, secret_scan.find_secrets(documents)
    )
    base_kinds = [rule.name for rule in secret_scan.SECRET_RULES if rule.is_base]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column | str) -> Column:
        spans = transform(findings, lambda f: concat_ws(":", f.kind, f.start, f.end))
        return array_join(spans, ",")

    return doc_findings.select(
        "doc_id",
        *[
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
        array_join("findings.verdict", ",").alias("verdicts"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by quantised inner product for every twentieth id."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=64)
    return top_k(vectors.where(col("vec_id") % 20 == 0), vectors, k=20)


HIGHEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS steps
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.steps, c.steps)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of ``SEQUENCE_TOKENS`` tokens."""
    return packing_assignments(read_table(spark, data_dir, "documents"))


def simhash_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate cluster."""
    documents = read_table(spark, data_dir, "documents")
    clusters = simhash.find_near_duplicates(documents, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 13-word windows across documents; return word counts and cleaned-text digests."""
    cleaned = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), window_words=13
    )
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = sha2(encode_utf8(normalized_text), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


WORDS_AFTER_SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS content
    FROM numbered
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY min(doc_id) OVER (PARTITION BY content) < doc_id
), covered AS (
    SELECT doc_id, unnest(range(place, place + 13)) AS place FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM numbered ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and cluster within its label, at cosine similarity >= 0.98."""
    embeddings = read_table(spark, data_dir, "embeddings")
    clusters = near_duplicate_vectors(embeddings, min_cosine=0.98, within="label")
    return clusters.withColumn("kept", col("vec_id") == col("component_id"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training labels and predict each document's probability of being high quality."""
    features = materialize(
        quality.extract_document_features(read_table(spark, data_dir, "documents"))
    )
    model = quality.fit_quality(features, training_labels(spark, data_dir))
    score = model.score(spark, col("statistics"))
    scored = features.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to 40 shards balanced by byte size, co-locating identical texts.

    Each row counts as its text plus 16 bytes of overhead. Shards are assigned by size rather than
    by key, so there is no stability guarantee when a shard is added and ``grown_shard`` is null.
    """
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(encode_utf8("text")).cast("long") + 16).alias("size"),
        crc32(encode_utf8("text")).alias("text_crc32"),
        xxhash64(encode_utf8("text")).alias("content"),
    )
    return assign_shards(
        materialize(doc_sizes), 40, group="content", size="size"
    ).select(
        *("doc_id", "size", "text_crc32", lit("bytes").alias("law"), "shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
    )


def tokens_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens on each line, tokenizing each document as a whole."""
    documents = read_table(spark, data_dir, "documents")
    lines = token_counts.line_sections()
    return token_counts.count_tokens(
        documents, lines, tokenizer_file(TOKENIZER), rule="largest"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the production mix."""
    return production_mix(read_table(spark, data_dir, "documents")).allotment()
