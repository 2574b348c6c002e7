-- The future windows in which nothing is varied.
-- needs: future_windows
FROM future_windows WHERE price_percent = 100 AND scenario = 'planned'
