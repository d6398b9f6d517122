import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from mailtide.storage.scratch import materialize
from tests.llm import corpora
from tests.llm.corpora import generate_text
from tests.support import assert_rows_equal, collect_rows, list_scratch_parquet_dirs

NO_LABELS = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}).empty_table()


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    pq.write_table(NO_LABELS, tmp_path / "labels.parquet")
    # The email address is synthetic.
    texts = [
        generate_text(1, 900),
        "too short",
        generate_text(1, 900),
        f"{generate_text(2, 60)}\n{generate_text(1, 900)}",
        generate_text(1, 900) + " end",
    ]
    rows = [
        *enumerate([*texts, f"{generate_text(3, 60)} kim@mail.example"]),
        *corpora.make_edge_case_documents(),
    ]
    docs = corpora.with_conflicting_columns(
        corpora.documents(spark, rows), "kept", "n_lines", "spans", "n_chars"
    )
    columns = docs.columns
    edge_case_ids = [9_004, 9_004, -5, 9_005]
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        outputs.append(docs)

    *filtered_dfs, packed_df = outputs
    expected_ids_by_stage = [
        [0, 2, 3, 4, 5, 9_004, None],
        [0, 3, 4, 5, 9_004],
        [0, 3, 5],
        [0, 3, 5],
    ]
    for output, ids in zip(filtered_dfs, expected_ids_by_stage, strict=True):
        assert output.columns == columns
        assert_rows_equal(
            output.select("doc_id"), [(doc_id,) for doc_id in ids + edge_case_ids]
        )
    expected_cleaned = [
        (text, len(text), "kept")
        for text in (generate_text(2, 60), f"{generate_text(3, 60)} [EMAIL]")
    ]
    assert_rows_equal(
        filtered_dfs[-1].filter("doc_id in (3, 5)").select("text", "n_chars", "kept"),
        expected_cleaned,
    )
    corpora.assert_conflicting_columns_preserved(filtered_dfs[-1])
    assert set(collect_rows(packed_df.select("doc_id"))) == set(
        collect_rows(filtered_dfs[-1].select("doc_id"))
    )


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("line_dedup", [-5, 9_003, 9_004, 9_004, 9_004, 9_005]),
        ("simhash_near_dedup", [-5, 9_000, 9_003, 9_004, 9_004, 9_005]),
        ("pii_redaction", [doc_id for doc_id, _ in corpora.make_edge_case_documents()]),
        (
            "best_fit_packing",
            [doc_id for doc_id, _ in corpora.make_edge_case_documents()],
        ),
    ],
)
def test_downstream_stage_handles_unfiltered_edge_case_rows(spark, tmp_path, name, ids):
    docs = corpora.with_conflicting_columns(
        corpora.documents(spark, corpora.make_edge_case_documents())
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    per_document_df = (
        result.filter("piece = 0") if name == "best_fit_packing" else result
    )
    assert_rows_equal(per_document_df.select("doc_id"), [(doc_id,) for doc_id in ids])


def test_packs_sample_contiguously_and_cleans_up_intermediate_tables(spark, data_root):
    existing_dirs = list_scratch_parquet_dirs(spark)
    sequence_lengths = {}
    packed_df = corpus_pipeline.run(spark, str(data_root / "sf0.001"))
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == sequence_lengths.get(sequence_id, 0)
        sequence_lengths[sequence_id] = offset + length
    assert max(sequence_lengths.values()) <= 4_096
    assert not [
        path
        for path in list_scratch_parquet_dirs(spark) - existing_dirs
        if path.name.startswith("step")
    ]


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    pq.write_table(NO_LABELS, tmp_path / "labels.parquet")
    pq.write_table(
        pa.schema({"doc_id": pa.int64(), "text": pa.string()}).empty_table(),
        tmp_path / "documents.parquet",
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
