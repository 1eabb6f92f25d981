from starmart.operators.counts import duplicate_summary, repeated_rows
from starmart.operators.dedup import distinct_rows, row_hashes, with_repeated_hash

ROWS = [(1, "a", 0.0), (1, "a", -0.0), (2, None, float("nan")), (2, None, float("nan")), (2, None, None), (3, "b", 1.0), (1, "a", 0.0)]


def test_only_copies_are_compared_in_full_and_each_row_stays_once(spark):
    rows = spark.createDataFrame(ROWS, "id int, name string, value double")
    compared = with_repeated_hash(*row_hashes(rows))
    assert sorted(row["id"] for row in compared.collect()) == [1, 1, 1, 2, 2]
    assert sorted(str(row["id"]) + str(row["name"]) for row in distinct_rows(rows).collect()) == ["1a", "2None", "2None", "3b"]
    assert sorted((row["id"], row["copies"]) for row in repeated_rows(rows).collect()) == [(1, 3), (2, 2)]
    summary = duplicate_summary({"rows": rows, "none": rows.where("id > 9")}).collect()
    assert sorted(map(tuple, summary)) == [("none", 0, 0, 0), ("rows", 7, 4, 3)]
