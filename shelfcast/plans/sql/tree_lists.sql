-- Each tree as parallel lists over its nodes. A `slot` is an input's place in the list of sales
-- lags, covariates and previous covariates.
WITH RECURSIVE nodes AS (
    SELECT tree_id, model_name, tree_weight, generate_subscripts(nodes, 1) - 1 AS pos,
           unnest(nodes, recursive := true),
           if(model_name LIKE '%daily', [1, 2, 3, 4, 5, 6, 7, 14, 28], [1, 2, 3, 4]) AS lags
    FROM model_trees),
slotted AS (
    SELECT *, if(feature = 'sales', list_position(lags, lag_periods),
                 len(lags) + 15 * lag_periods + list_position(
                     ['base_price', 'is_holiday', 'day_of_week', 'week_of_month', 'month_of_year',
                      'days_till_black_friday', 'days_till_christmas', 'days_till_summer',
                      'days_till_winter', 'is_promotion', 'days_till_thanksgiving',
                      'days_till_independence_day', 'base_price_rolling_3', 'base_price_rolling_7',
                      'base_price_rolling_30'], feature)) AS slot
    FROM nodes),
depths AS (
    SELECT tree_id, 0 AS pos, 0 AS depth FROM model_trees
    UNION ALL
    SELECT tree_id, unnest([left_pos, right_pos]), depth + 1
    FROM depths JOIN nodes USING (tree_id, pos)
    WHERE feature IS NOT NULL)
SELECT model_name, (SELECT max(depth) FROM depths) AS depth,
       list(slot ORDER BY pos) AS slots, list(threshold ORDER BY pos) AS thresholds,
       list(left_pos + 1 ORDER BY pos) AS lefts, list(right_pos + 1 ORDER BY pos) AS rights,
       list(tree_weight * leaf_value ORDER BY pos) AS leaves
FROM slotted
GROUP BY model_name, tree_id
