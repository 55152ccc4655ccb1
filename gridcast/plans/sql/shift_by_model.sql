-- Energy moved out and received per day and response model.
WITH responses AS (
    SELECT s.*, m.model,
           CASE WHEN s.spread <= 0 THEN 0.0
                WHEN m.model = 'threshold' THEN
                    CASE WHEN s.spread <= 0.30 THEN 0.0
                         ELSE 0.33 * 0.70 * least(1.0, (s.spread - 0.30) / (1.20 - 0.30)) END
                WHEN m.model = 'logistic' THEN 0.33 * 0.70 / (1 + exp(-4.0 * (s.spread - 0.60)))
                ELSE least(0.026 * greatest(s.spread, 0.0) * 0.80, 0.23 * 0.70) END AS share
    FROM shift_inputs s CROSS JOIN (SELECT unnest(['threshold', 'logistic', 'elasticity']) AS model) m
), moved AS (SELECT *, flexible * share AS out_mwh FROM responses),
received AS (
    SELECT PriceArea, model, target AS day_index, sum(out_mwh) AS in_mwh
    FROM moved WHERE target >= 0 GROUP BY 1, 2, 3
)
SELECT m.*, coalesce(r.in_mwh, 0.0) AS in_mwh,
       m.household - m.out_mwh + coalesce(r.in_mwh, 0.0) AS household_shifted
FROM moved m LEFT JOIN received r USING (PriceArea, model, day_index)
