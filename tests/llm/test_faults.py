"""Inputs that other rows or earlier runs have damaged."""

from lakeworks.llm import secret_scan, topk


def test_ledger_of_a_first_scan_cut_short(spark, tmp_path):
    ledger = tmp_path / "ledger"
    (ledger / "_temporary" / "0").mkdir(parents=True)  # what a stopped write leaves
    docs = spark.createDataFrame([(1, "password = abcdefgh1"), (2, None)], "doc_id long, text string")
    for _ in range(2):
        assert {r.doc_id: len(r.spans) for r in secret_scan.scan(docs, str(ledger)).collect()} == {1: 1, 2: 0}


def test_a_query_of_another_length_changes_no_other_answer(spark):
    rows = [(i, [i, 1, -i]) for i in range(8)] + [(100, [1, 2, 3, 4]), (101, [2, 0, 0, 1]), (102, []), (103, None)]
    vectors = spark.createDataFrame(rows, "vec_id long, v array<long>")
    got = [tuple(r) for r in topk.top_k(vectors, vectors.where("vec_id in (2, 100, 102, 103)"), 3).orderBy("query_id", "rank").collect()]
    # Each product with (2, 1, -2) is 4i + 1; only one other vector has four components.
    assert got == [(2, 1, 7, 29), (2, 2, 6, 25), (2, 3, 5, 21), (100, 1, 101, 6)]
