"""Loading valid rows only, and free SQL over the tables."""

import pytest

from trackreel.operators import quality
from trackreel.operators.quality import FOREIGN_KEYS, NOT_NULL, PRIMARY_KEYS, WAREHOUSE_TABLES
from trackreel.plans import diagnostics, warehouse
from trackreel.plans.pipeline import Pipeline


@pytest.fixture(scope="module")
def pipeline(spark, odd_dir):
    return Pipeline.for_data(spark, odd_dir)


def test_views_can_be_joined_by_name(spark, pipeline):
    views = warehouse.open_views(pipeline.tables())
    assert views.keys() == set(WAREHOUSE_TABLES)
    joined = spark.sql(
        """SELECT artist_name, title, genre, profession, track_name
           FROM fact_track_title JOIN dim_artist USING (key_artist) JOIN dim_track USING (key_track)
           JOIN dim_title USING (key_title) JOIN bridge_genre USING (key_title) JOIN dim_genre USING (key_genre)
           JOIN bridge_profession ON bridge_profession.key_artist = dim_artist.key_artist
           JOIN dim_profession USING (key_profession)"""
    )
    assert joined.count() > 0
    catalogue = {(r.view_name, r.column_name): r for r in diagnostics.column_catalogue(views).collect()}
    for view, table in views.items():
        rows = table.collect()
        for at, (column, kind) in enumerate(table.dtypes, 1):
            values = [r[column] for r in rows if r[column] is not None]
            r = catalogue.pop((view, column))
            assert (r.position, r.data_type, r.row_count) == (at, kind, len(rows))
            assert (r.non_null, r.distinct_values) == (len(values), len(set(values)))
    assert not catalogue
