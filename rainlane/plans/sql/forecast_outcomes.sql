-- Each forecast of a day with accidents beside what happened.
WITH issued AS (
    SELECT forecast_id, model_name, city, state, forecast_date AS date,
        if(isfinite(risk_score), risk_score, NULL) AS risk_score,
        if(isfinite(predicted_count), predicted_count, NULL) AS predicted_count
    FROM risk_forecasts
)
SELECT forecast_id, model_name, city, state, date, high_severity_flag AS label, risk_score,
    accident_count, predicted_count, accident_count - predicted_count AS residual
FROM issued
JOIN city_day_counts USING (city, state, date)
