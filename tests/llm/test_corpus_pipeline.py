"""End-to-end tests for the corpus pipeline, using synthetic documents."""

from collections import Counter
from random import Random

import corpus_pipeline
from tests.llm.corpora import generate_prose, write_tables
from tests.support import rows
from tillwise.llm import byte_bpe, queries
from tillwise.llm.vocabularies import resolve_vocabulary_path


def test_each_stage_processes_previous_stage_output(spark, tmp_path, monkeypatch):
    rng = Random(10)
    syllables = {"en": "th er an re ed in on", "fr": "é è eau ou le ment ai"}
    clean = [
        (generate_prose(rng, 120, syllables[lang]), lang) for lang in ["en", "fr"] * 20
    ]
    rejected = [(None, "en"), ("", None), ("12 34", "fr")]
    exact_duplicate = clean[0]
    near_duplicate = (clean[1][0] + " ou", "fr")
    texts = [*clean, *rejected, exact_duplicate, near_duplicate]
    records = [
        (doc_id, text, lang, ["a", "b", None][doc_id % 3])
        for doc_id, (text, lang) in enumerate(texts)
    ]
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def wrapper(session, docs, sf_dir):
            assert docs.dtypes == queries.read_table(spark, sf_dir, "documents").dtypes
            stage_inputs[name] = Counter(doc_id for (doc_id,) in rows(docs, "doc_id"))
            return stage(session, docs, sf_dir)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [spy_on_stage(*s) for s in corpus_pipeline.STAGES]
    )
    encoded_df = corpus_pipeline.run_pipeline(
        spark, write_tables(tmp_path, documents=records)
    )
    assert stage_inputs["language_id"] - stage_inputs["exact_dedup"] == Counter(
        [40, 41, 42]
    )
    assert stage_inputs["exact_dedup"] - stage_inputs["near_dedup"] == Counter([0])
    assert stage_inputs["near_dedup"] - stage_inputs["source_mix"] == Counter([44])
    assert {stage_inputs["byte_bpe"][doc_id] for doc_id in range(3, 40, 3)} == {2}
    assert abs(stage_inputs["byte_bpe"].total() - 60) <= 1

    decoded_df = byte_bpe.decode(
        encoded_df, resolve_vocabulary_path(queries.BYTE_RANKS)
    )
    expected = {
        (doc_id, texts[doc_id][0].encode()): copies
        for doc_id, copies in stage_inputs["byte_bpe"].items()
    }
    assert Counter(rows(decoded_df, "doc_id", "decoded")) == expected


def test_empty_input_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run_pipeline(spark, write_tables(tmp_path)).isEmpty()
