-- History and forecast rows of every usable series.
-- needs: series_timelines
SELECT * EXCLUDE (data), unnest(data, recursive := true) FROM series_timelines
