"""Working tables go when their block ends, also after an error; kept ones stay."""

import pytest

from wardline.llm.scratch import kept, passing


def test_only_passing_tables_are_removed(spark):
    with passing(spark) as keep:
        stays = kept(keep(spark.range(5).toDF("n"), "numbers").where("n > 1"), "numbers")
    assert sorted(r.n for r in stays.collect()) == [2, 3, 4]

    with pytest.raises(ZeroDivisionError), passing(spark) as keep:
        gone = keep(spark.range(5).toDF("n"), "numbers")
        assert gone.count() == 5
        raise ZeroDivisionError
    with pytest.raises(Exception, match="(?i)not.?exist|not.?found"):
        gone.collect()
