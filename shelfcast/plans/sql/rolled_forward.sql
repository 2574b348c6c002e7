-- The recursive forecast of each row of `windows`, which has `model_name`, `history` and
-- `covariates`: one row per step with its `prediction` and whole `units`.
-- needs: tree_lists
WITH RECURSIVE numbered AS MATERIALIZED (SELECT row_number() OVER () AS window_no, * FROM windows),
rolled AS (
    SELECT window_no, 0 AS step, history AS known FROM numbered
    UNION ALL
    SELECT window_no, step + 1,
           list_append(any_value(known), sum(leaves[list_reduce(range(depth), lambda pos, _:
               coalesce(if(x[slots[pos]] <= thresholds[pos], lefts[pos], rights[pos]), pos), 1)]))
    FROM (SELECT window_no, step, known, model_name,
                 [known[-n] FOR n IN if(model_name LIKE '%daily',
                                        [1, 2, 3, 4, 5, 6, 7, 14, 28], [1, 2, 3, 4])]
                     || covariates[step + 2] || covariates[step + 1] AS x
          FROM rolled JOIN numbered USING (window_no)
          WHERE step + 1 < len(covariates))
    JOIN tree_lists USING (model_name)
    GROUP BY window_no, step)
SELECT numbered.* EXCLUDE (covariates), step, known[-1] AS prediction,
       greatest(round_even(known[-1], 0), 0)::BIGINT AS units
FROM rolled JOIN numbered USING (window_no)
WHERE step > 0
