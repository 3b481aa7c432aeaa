from datetime import date

import pytest
from recoloom.sources.files import append_new_rows
from tests.support import assert_same_rows, frame

# Synthetic strings that CSV readers and writers often corrupt.
EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        "  padded\t",
        ",",
        '"',
        '""',
        '"quoted"',
        'a""b',
        '","',
        "\\",
        '\\"',
        "ends in \\",
        "\\N",
        "null",
    ),
    *(
        "\n",
        "\r",
        "\r\n",
        "a\r\nb\rc\n\nd",
        "#comment",
        "\x00",
        "a\x00b",
        "\ufeffmark",
        "\u2028",
        "ü東\U0001f3a7",
    ),
    *('\x00"x', '"\x00', "product_id", "x" * 100_000),
]


def test_append_inserts_only_new_keys_and_prunes_partitions(spark, tmp_path):
    def make_df(*ids: int):
        return frame(
            spark, day=[date(2025, 3, 1 + row_id // 10) for row_id in ids], id=ids
        )

    append_new_rows(make_df(1, 11, 12), str(tmp_path), ["id"], "day")
    assert_same_rows(
        append_new_rows(make_df(1, 12, 13), str(tmp_path), ["id"], "day"),
        make_df(1, 11, 12, 13),
    )
    (tmp_path / "day=2025-03-01" / "unreadable.parquet").write_text(
        "made up for the test"
    )
    result_df = append_new_rows(make_df(13, 14), str(tmp_path), ["id"], "day")
    assert_same_rows(result_df.filter("day > '2025-03-01'"), make_df(11, 12, 13, 14))
