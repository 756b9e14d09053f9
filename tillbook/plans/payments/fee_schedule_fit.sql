WITH fitted AS (
    SELECT
        currency, amount, fee,
        min(amount) OVER same < max(amount) OVER same AS amounts_vary,
        if(amounts_vary, regr_slope(fee, amount) OVER same, NULL) AS slope,
        if(amounts_vary, regr_intercept(fee, amount) OVER same, NULL) AS intercept
    FROM {{distinct_txns}} JOIN payouts USING (payout_id)
    WHERE type = 'CHARGE' AND amount > 0 AND fee IS NOT NULL
    WINDOW same AS (PARTITION BY currency)
)
SELECT
    currency, count(*) AS charge_count,
    round(any_value(slope), 8) AS rate, round(any_value(intercept), 8) AS flat_fee,
    round(sqrt(avg((fee - slope * amount - intercept) ** 2)), 8) AS rmse
FROM fitted
GROUP BY currency
