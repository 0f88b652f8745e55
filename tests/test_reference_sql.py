"""Every query that has reference SQL returns the same rows as that SQL,
on the small copy with odd rows and on sf0.01."""

import pytest

from keyledger.plans.reference_sql import reference_sql, reference_sql_names
from tests.compare import bag, diff, duck, rows_of_duck, rows_of_spark
from tests.conftest import data
from tests.registry import QUERIES

DATASETS = ["odd", "sf0.01"]


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request):
    base = data(request.param)
    return base, duck(base)


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, dataset, name):
    base, con = dataset
    df = QUERIES[name](spark, base)
    cols, expected = rows_of_duck(con, reference_sql(name))
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    got = rows_of_spark(df)
    assert bag(got) == bag(expected), diff(got, expected)
