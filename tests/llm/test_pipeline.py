"""Tests that each pipeline stage removes only the test records it is meant to filter out."""

import corpus_pipeline
from postvigil.llm.corpus import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    abusive,
    assert_columns_preserved,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import list_scratch_tables, collect_sorted_tuples


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    passage = generate_text("passage", 60)
    benchmark_text = generate_text("item", 30)
    texts = {doc_id: generate_text(doc_id, 120) for doc_id in range(100)} | {
        doc_id: abusive(doc_id) for doc_id in range(100, 130)
    }
    texts |= {
        200: generate_text("long", 3000),
        201: generate_text("long", 3000) + " more",
        202: texts[5],
    }
    texts |= {
        300: f"{generate_text(300, 200)} {passage}",
        301: f"{passage}|{generate_text(301, 200)}",
        302: texts[7][:200],
    }
    texts |= {400: f"{generate_text(400)} {benchmark_text}"} | dict(
        enumerate(EDGE_CASE_TEXTS, 500)
    )
    docs = [
        (doc_id, text, None, f"s{doc_id % 3 % 2}", len(text or ""))
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in range(20, 125)]
    corpus = write_corpus(
        tmp_path,
        documents=docs + docs[:1],
        labels=labels,
        benchmark=[(1, benchmark_text), (2, None)],
    )

    extra_columns = [
        "toxicity",
        "repeats",
        "leaks",
        "rest",
        "fingerprint",
        "topic",
        "stays",
        "rows",
    ]
    current_df = with_conflicting_columns(
        read_table(spark, corpus, "documents"), *extra_columns, "weight", "copies"
    )
    input_dtypes, remaining_ids = current_df.dtypes, set(texts)
    removed_ids_by_stage = [range(100, 130), [201, 202, 501, 502, 503], [302], [400]]
    for (name, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        stage(spark, current_df, corpus).write.parquet(f"{tmp_path}/{name}")
        current_df, remaining_ids = spark.read.parquet(
            f"{tmp_path}/{name}"
        ), remaining_ids - set(removed_ids)
        assert {
            doc_id for doc_id, in collect_sorted_tuples(current_df, "doc_id")
        } == remaining_ids and current_df.dtypes == input_dtypes, name
    texts[301] = texts[301].removeprefix(passage)
    assert collect_sorted_tuples(current_df, "doc_id", "text", "n_chars") == [
        (i, texts[i], len(texts[i] or "")) for i in sorted(remaining_ids)
    ]

    mixture_df = corpus_pipeline.mix_sources(spark, current_df, corpus)
    assert (
        0.3 < mixture_df.count() / len(remaining_ids) < 0.7
        and mixture_df.filter("copies < 1").isEmpty()
    )
    assert_columns_preserved(mixture_df, *extra_columns)


def test_full_run_samples_only_documents_that_pass_every_stage(spark, tmp_path):
    benchmark_text = generate_text("item", 30)
    texts = [generate_text(doc_id, 120) for doc_id in range(120)] + [
        abusive(doc_id) for doc_id in range(120, 150)
    ]
    texts += [
        *texts[:20],
        *(text[:200] for text in texts[20:40]),
        f"{generate_text('leak')} {benchmark_text}",
    ]
    docs = [
        (doc_id, text, "aa", f"s{doc_id % 3 % 2}", len(text))
        for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, int(doc_id >= 120)) for doc_id in range(40, 145)]
    corpus = write_corpus(
        tmp_path, documents=docs, labels=labels, benchmark=[(1, benchmark_text)]
    )
    sampled = collect_sorted_tuples(
        corpus_pipeline.run(spark, corpus), "doc_id", "text", "topic", "copies"
    )
    assert all(doc_id < 120 and text == texts[doc_id] for doc_id, text, _, _ in sampled)
    assert (
        45 <= sum(row[3] for row in sampled) <= 75
        and len({row[2] for row in sampled}) > 3
    )


def test_empty_corpus_returns_no_rows_and_keeps_only_result_table(spark, tmp_path):
    tables_before = list_scratch_tables(spark)
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).count() == 0
    assert len(list_scratch_tables(spark) - tables_before) == 1
