"""Queries that run each text operator on a full input table with production parameters.

Large outputs, such as token ids, are reported as SHA-256 digests so that runs are easy to compare.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from marketlake.llm.bpe import Vocabulary, encode_texts
from marketlake.llm.decontaminate import find_contamination
from marketlake.llm.expressions import null_to_empty
from marketlake.llm.jaccard import find_similarity_groups
from marketlake.llm.quality import evaluate_quality
from marketlake.llm.secret_scan import SECRET_PATTERNS, find_secrets
from marketlake.llm.sharding import (
    assign_shards,
    build_balanced_tree,
    compute_placement,
)
from marketlake.llm.shingles import SimilarityConfig
from marketlake.llm.tables import read_table, get_tokenizer_path
from marketlake.llm.toxicity import learn_lexicon, score_toxicity
from marketlake.llm.unigram import UnigramModel, count_tokens
from marketlake.llm.urls import Rule, is_junk_page, classify_urls
from marketlake.scratch import stored

BPE_RANKS = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def bpe_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and decoded bytes."""
    vocabulary = Vocabulary.read(get_tokenizer_path(BPE_RANKS, tokenizer_dir))
    return encode_texts(
        read_table(spark, input_dir, "documents"), vocabulary, decode=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        _digest(col("ids").cast("array<string>"), " ").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def jaccard_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components (Jaccard >= 0.85 on 4-word shingles)."""
    return find_similarity_groups(
        read_table(spark, input_dir, "documents"),
        SimilarityConfig(4, Fraction(85, 100)),
    )


def benchmark_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each document, count the words covered by benchmark 10-grams and the benchmark items matched."""
    contamination = find_contamination(
        read_table(spark, input_dir, "documents"),
        read_table(spark, input_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        _digest(sort_array(col("item_ids").cast("array<string>")), ",").alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allow or block each page's URL. Pages are unlabelled, so templates use junk detection as a proxy label."""
    pages = read_table(spark, input_dir, "pages")
    return classify_urls(pages.withColumn("is_bad", is_junk_page("html")), URL_RULES)


def token_counts(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document using the best-scoring segmentation over a 32k SentencePiece vocabulary."""
    model = UnigramModel.read(get_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return count_tokens(read_table(spark, input_dir, "documents"), model)


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on 80% of the labels; the rest are held out."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, input_dir, "documents")
    lexicon = learn_lexicon(
        docs, read_table(spark, input_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, lexicon).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def secret_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of known-pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return transform(
            spans,
            lambda finding: concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )

    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return find_secrets(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        _digest(format_spans(filter_by_kind(*kinds)), ",").alias("base_sha256"),
        array_join(format_spans("spans"), ",").alias("spans"),
    )


def shard_plan(spark: SparkSession, input_dir: str, n_shards: int = 24) -> DataFrame:
    """Assign each document a shard (keyed by id) and a slot, and report its shard if one more were added."""
    text = null_to_empty("text")
    doc_stats = read_table(spark, input_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("bigint") + 8).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    grown_shard = compute_placement("doc_id", build_balanced_tree(n_shards + 1))[
        "shard"
    ].alias("grown_shard")
    return assign_shards(stored(doc_stats), build_balanced_tree(n_shards)).select(
        *doc_stats.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        grown_shard,
        "region",
        "rack",
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate each document's text metrics against the base rules and the cutoffs certified for its language."""
    evaluated = evaluate_quality(
        read_table(spark, input_dir, "documents"),
        read_table(spark, input_dir, "labels"),
    )
    return evaluated.drop("n_capitals", "n_digits")


def _digest(texts: Column, separator: str) -> Column:
    return sha2(array_join(texts, separator), 256)
