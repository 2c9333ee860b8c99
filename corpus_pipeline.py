"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes a SparkSession, the previous stage's output and the directory of input tables. All but the
last preserve the input columns, including any extra ones, and empty input produces empty output. Each result
is materialized to shared storage, so losing an executor recomputes at most part of one stage.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from marketlake.llm.bpe import Vocabulary, encode_texts
from marketlake.llm.decontaminate import drop_contaminated
from marketlake.llm.jaccard import drop_near_duplicates
from marketlake.llm.quality import filter_by_quality
from marketlake.llm.queries import BPE_RANKS
from marketlake.llm.secret_scan import redact_secrets
from marketlake.llm.tables import read_table, get_tokenizer_path
from marketlake.scratch import staged, stored


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the thresholds certified on ``labels``, e.g. null texts."""
    return filter_by_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id in each connected component.

    Two documents are connected if their 5-word shingles have a Jaccard similarity of at least 0.8.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item or contain a whole shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and update ``n_chars``. Keeps all rows; those without secrets or text are unchanged."""
    return redact_secrets(docs, length_column="n_chars")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token count, token ``ids`` (empty for null text) and SHA-256 of the decoded bytes."""
    return encode_texts(
        docs, Vocabulary.read(get_tokenizer_path(BPE_RANKS)), decode=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the ``documents`` table, materializing the output of each.

    Only the final result is retained.
    """
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    docs = read_table(spark, sf_dir, "documents")
    with ExitStack() as stack:
        for stage in intermediate_stages:
            docs = stack.enter_context(staged(stage(spark, docs, sf_dir)))
        return stored(final_stage(spark, docs, sf_dir))
