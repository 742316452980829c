"""Test the corpus pipeline end to end on a synthetic corpus with one case per stage."""

import corpus_pipeline
from shopwright.session import materialize
from tests.llm.support import assert_extra_columns_preserved, generate_text


def test_each_stage_processes_previous_stage_output(spark, frame, odd_docs):
    multiline_text = "\n".join(generate_text(seed, 12) for seed in range(20, 50))
    cases = {
        10: multiline_text,
        11: multiline_text,
        12: f"{generate_text(9, 30)}\n{multiline_text}",
        13: generate_text(8, 90),
        14: f"{generate_text(8, 90)} kati",
    }
    duplicate_docs = frame("doc_id BIGINT, text STRING", *cases.items()).selectExpr(
        "*", "'aa'", "'web'", "length(text)", *["'own'"] * (len(odd_docs.columns) - 5)
    )
    docs, results = odd_docs.union(duplicate_docs), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, "unused"))
        results[name] = docs.toPandas()
    ids_by_stage = {
        name: sorted(result.doc_id.fillna(0)) for name, result in results.items()
    }
    packed_chunks = results.pop("packing")

    assert ids_by_stage["language_id"] == [0, 4, 5, 5, 10, 11, 12, 13, 14]
    assert ids_by_stage["line_dedup"] == [0, 4, 5, 5, 10, 12, 13, 14]
    assert ids_by_stage["near_dedup"] == [0, 4, 5, 10, 12, 13]
    assert ids_by_stage["source_mix"] == sorted([4] + [0, 5, 10, 12, 13] * 3)
    assert ids_by_stage["source_mix"] == sorted(
        packed_chunks.doc_id[packed_chunks.piece == 0].fillna(0)
    )
    assert (
        results["line_dedup"].set_index("doc_id").n_chars[12] < len(multiline_text) / 2
    )
    assert packed_chunks.groupby("sequence_id").length.sum().max() <= 1024
    for result in results.values():
        assert list(result.columns) == odd_docs.columns
        assert (result.n_chars == result.text.str.len()).all()
        assert_extra_columns_preserved(result)


def test_empty_corpus_returns_no_sequences(spark, odd_docs, tmp_path):
    odd_docs.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).isEmpty()
