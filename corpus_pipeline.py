"""Pipeline that turns raw documents into a packed training mix.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession

from bronzeyard.core.scratch import materialize, workspace
from bronzeyard.core.skew import look_up
from bronzeyard.llm import quality, queries, secret_scan, simhash


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labeled documents and drop any document it rejects.

    Null text is scored as an empty string. If no document has a label, all are kept.
    """
    labels_df = queries.training_labels(spark, sf_dir)
    training_df = look_up(
        docs, labels_df.select("doc_id").distinct(), ["doc_id"], "semi"
    )
    model = quality.fit_quality(
        quality.extract_document_features(training_df), labels_df
    )
    return quality.filter_by_quality(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document per SimHash cluster. Null and blank texts form one cluster."""
    clusters_df = simhash.find_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )
    return simhash.keep_representatives(docs, clusters_df)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact detected secrets and recompute ``n_chars`` for redacted texts. No rows are dropped."""
    return secret_scan.redact(
        docs, secret_scan.find_secrets(docs), length_column="n_chars"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Copies keep their ID."""
    return queries.production_mix(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row, including duplicates, a position in a training sequence."""
    return queries.packing_assignments(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *doc_stages, (_, final_stage) = STAGES
    with workspace(spark) as scratch:
        for _, stage in doc_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
