from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD,
    create_documents_df,
    with_conflicting_columns,
)
from tests.llm.test_exact_dedup import brute_force_duplicates as exact_groups
from tests.llm.test_jaccard_join import brute_force_components as near_groups
from tests.support import collect_sorted
from wayledger.llm.bpe import decode_ids
from wayledger.llm.corpus import store
from wayledger.llm.queries import load_production_vocabulary, quality_scores, read_table


def collect_stage_outputs(spark, docs, sf_dir):
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(docs := store(stage(spark, docs, sf_dir)))
    return outputs


def count_words(rows):
    return sum(len(WORD.findall(text)) for _, text in rows)


def test_each_stage_transforms_previous_stage_output(spark, small_sample):
    docs = read_table(spark, small_sample, "documents")
    *stage_dfs, tokens_df = collect_stage_outputs(spark, docs, small_sample)
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    filtered, exact_deduped, near_deduped, mixed = (
        collect_sorted(df.select("doc_id", "text")) for df in stage_dfs
    )

    accepted_df = (
        quality_scores(spark, small_sample).filter("predicted = 1").select("doc_id")
    )
    assert [(doc_id,) for doc_id, _ in filtered] == collect_sorted(accepted_df)
    groups = sorted(exact_groups([text for _, text in filtered]))
    assert exact_deduped == [
        filtered[index]
        for index, canonical_index, *_ in groups
        if index == canonical_index
    ]
    groups = near_groups([text for _, text in exact_deduped])
    assert near_deduped == [
        exact_deduped[index]
        for index, _, canonical_index in groups
        if index == canonical_index
    ]
    assert docs.count() > len(filtered) > len(exact_deduped) > len(near_deduped)
    assert count_words(mixed) == pytest.approx(1.5 * count_words(near_deduped), abs=10)
    assert max(Counter(doc_id for doc_id, _ in mixed).values()) == 2

    decoded_df = decode_ids(tokens_df, load_production_vocabulary(spark))
    assert (
        collect_sorted(decoded_df.select("doc_id", decoded_df.decoded.cast("string")))
        == mixed
    )
    assert collect_sorted(corpus_pipeline.run(spark, small_sample)) == collect_sorted(
        tokens_df
    )


@pytest.mark.parametrize(
    "name, ids",
    [
        ("quality", [None, 3, 4, 5, 6, 7, 7, 8]),
        ("exact_dedup", [2, 3, 4, 5, 6, 7, 8]),
        ("near_dedup", [0, 1, 2, 3, 4, 5, 6, 7]),
        ("mix", [3, 4, 5, 6, 7, 8]),
        ("tokenize", [None, 0, 1, 2, 3, 4, 5, 6, 7, 7, 8]),
    ],
)
def test_stages_handle_edge_case_rows_and_empty_input(spark, tmp_path, name, ids):
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rows = [(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (7, "long " * 50_000, "a"),
        (7, "long " * 50_000, "a"),
        (8, "ONE", "a"),
        (None, "z", "a"),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    stage = dict(corpus_pipeline.STAGES)[name]

    result_df = stage(spark, docs, str(tmp_path))
    doc_ids_df = (
        result_df.select("doc_id").distinct()
        if name == "mix"
        else result_df.select("doc_id")
    )
    assert [doc_id for (doc_id,) in collect_sorted(doc_ids_df)] == ids
    assert name == "tokenize" or result_df.dtypes == docs.dtypes
    assert stage(spark, docs.limit(0), str(tmp_path)).collect() == []
