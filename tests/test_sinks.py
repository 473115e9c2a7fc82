"""CSV hand-off folders read back to their source rows; load types."""
from trackreel.plans.pipeline import Pipeline
from trackreel.sources import sinks


def test_export_round_trip(spark, odd_dir, tmp_path):
    p = Pipeline.for_data(spark, odd_dir)
    frames = {"matches": p.link_tracks_titles(), **p.tables()}
    counts = {r.file_set: r.data_rows for r in sinks.export_stage_csv(spark, frames, str(tmp_path / "out")).collect()}
    for name, df in frames.items():
        expected = sinks.csv_frame(name, df)
        back = sinks.read_csv_folder(spark, str(tmp_path / "out" / name), expected.schema)
        assert counts[name] == df.count()
        assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0, name
        assert back.columns == [h for h, _ in sinks.CSV_HEADERS[name]]
