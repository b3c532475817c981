"""Tests for the corpus queries and pipeline on sample data and synthetic edge cases."""

import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reelstats.llm import queries
from reelstats.llm.__main__ import main
from reelstats.llm.data_folder import read_corpus_table
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES
from tests.support import assert_same_rows, settings


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet")


def load_texts(data_dir):
    return {
        row["doc_id"]: row["text"] for row in table(data_dir, "documents").to_pylist()
    }


def encode_and_pack(tokenizer, text, *suffix_ids):
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    return np.array([*ids, *suffix_ids], "<u4").tobytes()


def test_digests_match_reference_tokenizer(spark, small_dir, tokenizer):
    texts, expected = load_texts(small_dir), []
    for id_, text in texts.items():
        id_bytes = encode_and_pack(tokenizer, text)
        digests = [
            hashlib.sha256(data).hexdigest() for data in (id_bytes, text.encode())
        ]
        expected.append((id_, len(id_bytes) // 4, *digests))
    assert_same_rows(queries.bpe_round_trip(spark, small_dir), expected)
    for row in queries.sequence_packing(spark, small_dir).collect():
        id_bytes = encode_and_pack(tokenizer, texts[row.doc_id], 0)
        assert row.ids_crc32 == zlib.crc32(id_bytes[4 * row.start :][: 4 * row.length])


def test_held_out_labels_are_predicted_without_leaking_into_training(
    spark, medium_dir, tmp_path
):
    labels = table(medium_dir, "labels").to_pandas()
    scores = queries.toxicity_scores(spark, medium_dir).toPandas()
    held_out = scores[scores.held_out].merge(labels)
    assert all(zlib.crc32(str(id_).encode()) % 3 == 1 for id_ in held_out.doc_id)
    assert (held_out.predicted == held_out.toxic).mean() > 0.93

    labels.loc[labels.doc_id.isin(held_out.doc_id), "toxic"] = 1
    labels.to_parquet(tmp_path / "labels.parquet")
    pq.write_table(table(medium_dir, "documents"), tmp_path / "documents.parquet")
    assert_same_rows(
        queries.toxicity_scores(spark, str(tmp_path)), scores.itertuples(index=False)
    )


def test_license_scan_detects_licenses_in_sample_data(spark, medium_dir):
    phrases = {
        "MIT": "MIT License",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "version 3",
    }
    matches = queries.license_scan(spark, medium_dir).collect()
    for name, phrase in phrases.items():
        expected = {
            id_ for id_, text in load_texts(medium_dir).items() if phrase in text
        }
        assert (
            {row.doc_id for row in matches if row.license == name} == expected != set()
        )


def test_embedding_neighbours_have_high_recall(spark, medium_dir):
    embeddings = table(medium_dir, "embeddings").sort_by("vec_id")
    vectors = np.array(embeddings["embedding"].to_pylist())
    scores = vectors @ vectors.T - 9 * np.eye(len(vectors))
    exact = {
        (q, id_)
        for q in range(0, len(vectors), 20)
        for id_ in np.argsort(-scores[q])[:20]
    }
    actual = (
        queries.embedding_neighbours(spark, medium_dir)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(exact) and len(
        exact & set(map(tuple, actual))
    ) >= 0.95 * len(exact)


def test_cli_writes_shards_and_shard_assignments(spark, small_dir, tmp_path):
    main(["document_shards", "--data", small_dir, "--output", str(tmp_path)])
    shards_df = spark.read.parquet(str(tmp_path / "shards" / "rows"))
    assert dict(shards_df.select("doc_id", "text").collect()) == load_texts(small_dir)
    assert (
        spark.read.parquet(str(tmp_path / "document_shards")).count()
        == shards_df.count()
    )


def test_stages_remove_toxic_low_quality_and_duplicate_text(
    spark, medium_dir, tmp_path
):
    docs_df = read_corpus_table(spark, medium_dir, "documents")
    labels = table(medium_dir, "labels").to_pandas()
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, medium_dir).write.parquet(str(tmp_path / name))
        assert spark.read.parquet(str(tmp_path / name)).schema == docs_df.schema
        docs_df = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(docs_df.toPandas())
    non_toxic, high_quality, deduplicated, cleaned = stage_outputs

    assert labels[labels.toxic == 1].doc_id.isin(non_toxic.doc_id).mean() < 0.2
    assert labels[labels.quality == 0].doc_id.isin(high_quality.doc_id).mean() < 0.05
    assert (
        labels.query("quality == 1 and toxic == 0")
        .doc_id.isin(high_quality.doc_id)
        .mean()
        > 0.98
    )
    assert deduplicated.text.is_unique and not high_quality.text.is_unique
    assert (cleaned.n_chars == cleaned.text.str.len()).all()
    assert 0.8 < cleaned.n_chars.sum() / deduplicated.n_chars.sum() < 1


@pytest.mark.parametrize("is_empty", [False, True])
def test_pipeline_packs_edge_case_rows_and_cleans_up_checkpoints(
    spark, small_dir, tokenizer, tmp_path, is_empty
):
    words = " ".join(f"word{n}" for n in range(60))
    rows = [
        (1, None),
        (2, ""),
        (3, words),
        (3, words),
        (4, words + " fresh" * 200),
        (None, "x"),
    ]
    rows = [] if is_empty else rows
    columns = {"doc_id": pa.array([id_ for id_, _ in rows], pa.int64())}
    columns |= dict.fromkeys(
        ["text", *CONFLICTING_COLUMN_NAMES], pa.array([t for _, t in rows], pa.string())
    )
    pq.write_table(pa.table(columns), tmp_path / "documents.parquet")
    pq.write_table(table(small_dir, "labels")[:0], tmp_path / "labels.parquet")

    actual = defaultdict(bytes)
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path / "scratch")}):
            for row in (
                corpus_pipeline.run(spark, str(tmp_path)).orderBy("piece").collect()
            ):
                actual[row.doc_id] += row.ids
    expected = (
        {} if is_empty else {1: "", 3: words, 4: " ".join(["fresh"] * 200), None: "x"}
    )
    assert actual == {
        id_: encode_and_pack(tokenizer, text, 0) for id_, text in expected.items()
    }
    assert len(list((tmp_path / "scratch").iterdir())) == 1
