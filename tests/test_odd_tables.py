"""The reference-SQL comparisons again on tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from linkpulse import jobs


@pytest.fixture(scope="module")
def odd(data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    return folder


def test_decode_short_codes_inverts_encoding_on_odd_tables(spark, odd):
    from pyspark.sql import functions as F

    from linkpulse.functions import base62

    decoded = jobs.decode_short_codes(spark, odd)
    valid = decoded.where("valid AND NOT startswith(code, '0')")
    assert valid.where(base62.encode(F.col("decoded_id")) != F.col("code")).count() == 0
    assert decoded.where("NOT valid AND decoded_id IS NOT NULL").count() == 0
