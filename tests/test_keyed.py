"""Merging made-up registrations into a keyed table."""

import glob
import random

import pytest

from cohortlab.plans import panel

COLUMNS = panel.CANDIDATE_SCHEMA.names


def made_up_lines():
    rng = random.Random(4)
    return [
        (rng.randrange(12), term, rng.choice("AB"), rng.choice([None, "20110101", "20120601"]), "F", f"students/{term}/{file}", n)
        for term in (2011, 2012, 2013)
        for file in ("main.txt", "supplement_1.txt")
        for n in range(1, 15)
    ]


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("seed", range(3))
def test_any_order_of_arrival_gives_the_batch_result(spark, tmp_path, seed):
    lines = made_up_lines()
    want = rows_of(panel.enrolment_panel(spark.createDataFrame(lines, panel.CANDIDATE_SCHEMA)))
    table = panel.panel_table(spark, str(tmp_path))
    assert table.read().count() == 0
    files = sorted({line[5] for line in lines})
    random.Random(seed).shuffle(files)
    for name in [*files, files[0]]:
        arrived = spark.createDataFrame([line for line in lines if line[5] == name], panel.CANDIDATE_SCHEMA)
        assert table.upsert(arrived) == [name.split("/")[1]]
    assert rows_of(panel.finish_panel(table.read())) == want
    assert table.upsert(arrived.where("false")) == []


def test_an_unfinished_merge_changes_nothing(spark, tmp_path):
    lines = made_up_lines()
    table = panel.panel_table(spark, str(tmp_path))
    table.upsert(spark.createDataFrame(lines, panel.CANDIDATE_SCHEMA))
    before, files = rows_of(table.read()), len(glob.glob(f"{tmp_path}/data/*"))

    def broken(rows):
        return panel.pick_winners(rows).withColumn("status", panel.F.raise_error(panel.F.lit("stopped")))

    table.merge = broken
    with pytest.raises(Exception, match="stopped"):
        table.upsert(spark.createDataFrame(lines[:20], panel.CANDIDATE_SCHEMA))
    assert rows_of(table.read()) == before
    assert len(glob.glob(f"{tmp_path}/data/*")) >= files
