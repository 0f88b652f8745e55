"""Text that must match to its last character (payloads made up for the test)."""

import pytest
from pyspark.sql import functions as F

from keyledger.functions.text import space_pieces
from keyledger.sources.order_json import parsed


@pytest.mark.parametrize("payload, good", [
    ('{"orderId":1}', True), (' {"orderId":1} \n', True), ("null", True), ('"]"', True),
    ('{"orderId":1} xyz', False), ('{"orderId":1}{"orderId":2}', False), ('{"orderId":1}]', False),
    ('{"orderId":1},{"orderId":2}', False), ("null xyz", False), ('{"orderId":', False),
])
def test_payload_is_exactly_one_json_value(spark, payload, good):
    row = spark.createDataFrame([(payload,)], "p string").select(parsed(F.col("p")).isNotNull()).first()
    assert row[0] is good


def test_a_final_line_break_keeps_the_space_before_it(spark):
    row = spark.createDataFrame([("hello \n",)], "m string").select(space_pieces("m")).first()
    assert row[0] == ["hello", "\n"]
