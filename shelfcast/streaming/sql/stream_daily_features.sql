-- The daily collection once every line has arrived.
-- needs: build_daily_features
FROM build_daily_features
