"""Queries that run each operator with production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import byte_bpe
from tillwise.llm.batches import limit_arrow_batches
from tillwise.llm.exact_dedup import mark_duplicates
from tillwise.llm.jaccard_join import cluster_near_duplicates
from tillwise.llm.language import fit_languages
from tillwise.llm.main_text import extract_main_text
from tillwise.llm.mixing import MixConfig, cyclic_weights, plan_mix
from tillwise.llm.pitman_yor import score_texts
from tillwise.llm.quality import fit_quality, with_statistics
from tillwise.llm.shingles import SimilarityConfig
from tillwise.llm.token_counts import count_tokens
from tillwise.llm.top_k import quantize, top_k_search
from tillwise.llm.vocabularies import resolve_vocabulary_path
from tillwise.llm.workspace import persist_result
from tillwise.sources.datasets import get_table_path

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 2048
TRAINING_MIX = MixConfig(cyclic_weights([5, 2, 1]), budget=1.5, max_epochs=2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in :data:`TABLE_SCHEMAS`."""
    limit_arrow_batches(spark)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in ``fold``, assigned deterministically by the CRC32 of its ID."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, resolve_vocabulary_path(WORD_TOKENIZER)).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on four of five folds."""
    docs = read_table(spark, data_dir, "documents")
    features_df = persist_result(with_statistics(docs).select("doc_id", "statistics"))
    held_out = in_fold(0, 5)
    train_labels_df = read_table(spark, data_dir, "labels").filter(~held_out)
    model = fit_quality(features_df.join(train_labels_df, "doc_id"), "quality")
    predicted = (F.col("score") >= 0.3).cast("int")
    return model.score(features_df).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on three of four folds."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(2, 4)
    )
    model = fit_languages(docs.filter(~F.col("held_out")))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.85 on 4-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, SimilarityConfig(width=4, threshold=0.85))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability and perplexity, training on six of seven folds."""
    scores_df = score_texts(
        read_table(spark, data_dir, "documents"), training=~in_fold(2, 7)
    )
    metric_cols = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )
    return scores_df.select(
        "doc_id", (~F.col("trained")).alias("held_out"), *metric_cols
    )


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SHA-256 digests of each document's token IDs and decoded bytes."""
    ranks_path = resolve_vocabulary_path(BYTE_RANKS)
    encoded_df = byte_bpe.encode(
        read_table(spark, data_dir, "documents"), ranks_path, packed=True
    )
    return byte_bpe.decode(encoded_df, ranks_path).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the ID of the document to keep."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", digest)
    return mark_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    plan_df = plan_mix(read_table(spark, data_dir, "documents"), TRAINING_MIX)
    return plan_df.select("doc_id", "size", "source_size", "target", "taken")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding self-matches."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", quantize("embedding", 64).alias("vector")
    )
    return top_k_search(vectors_df.filter(F.col("vec_id") % 20 == 0), vectors_df, k=20)


QUERIES = (
    token_counts,
    quality_scores,
    languages,
    near_duplicate_classes,
    language_model_scores,
    encoding_digests,
    exact_duplicates,
    source_mix,
    page_texts,
    nearest_vectors,
)
