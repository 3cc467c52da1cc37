"""Build a deduplicated, mixed and tokenised training corpus from raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last preserve the documents schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm import byte_bpe
from tillwise.llm.batches import limit_arrow_batches
from tillwise.llm.exact_dedup import drop_duplicates
from tillwise.llm.jaccard_join import drop_near_duplicates
from tillwise.llm.language import fit_languages
from tillwise.llm.mixing import mix_sources
from tillwise.llm.queries import BYTE_RANKS, TRAINING_MIX, read_table
from tillwise.llm.shingles import SimilarityConfig
from tillwise.llm.vocabularies import resolve_vocabulary_path
from tillwise.llm.workspace import Workspace, persist_result
from tillwise.session import session_builder
from tillwise.sources.parquet import write_parquet

# A text scores 1/4 when both the family and the language predictions are ties.
MIN_LANGUAGE_SCORE = 0.4


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the labelled languages."""
    limit_arrow_batches(spark)
    return fit_languages(docs).keep_identified(docs, MIN_LANGUAGE_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the largest id in each group."""
    return drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs, SimilarityConfig(width=5, threshold=0.8))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count."""
    return mix_sources(docs, TRAINING_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text column with byte-level BPE token ids."""
    limit_arrow_batches(spark)
    return byte_bpe.encode(docs, resolve_vocabulary_path(BYTE_RANKS)).drop("text")


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix),
    ("byte_bpe", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with Workspace() as workspace:
        for _, stage in filter_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line and write the encoded documents to Parquet."""
    parser = argparse.ArgumentParser(
        description="Turn documents into a tokenised training corpus."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="where to store the result")
    args = parser.parse_args()
    write_parquet(
        run_pipeline(session_builder().getOrCreate(), args.data_dir), args.output
    )


if __name__ == "__main__":
    main()
