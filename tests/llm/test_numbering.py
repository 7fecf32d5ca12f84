from pyspark.sql.functions import col

from bronzeyard.llm.numbering import number_rows_by_key
from tests.llm.corpus import table
from tests.support import collect_tuples


def test_row_numbers_are_contiguous_and_independent_of_partitioning(spark):
    sizes = [3000, 0, 1, 17]
    # Each member ID appears twice.
    rows = [(group, n // 2) for group, size in enumerate(sizes) for n in range(size)]

    def collect_numbered_rows(num_partitions: int) -> list[tuple]:
        input_df = table(spark, rows, "team int, member long", num_partitions)
        result_df = number_rows_by_key(input_df, "team", sizes, col("member"), "rank")
        return collect_tuples(result_df, "team", "rank", "member")

    actual = collect_numbered_rows(2)
    expected = [(g, n) for g, size in enumerate(sizes) for n in range(size)]
    assert [row[:2] for row in actual] == expected
    assert actual == collect_numbered_rows(7)
