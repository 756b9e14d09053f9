WITH listed AS {{period_payouts}}
SELECT payout_id, category, coalesce(amount, 0) AS gross, coalesce(fee, 0) AS fees,
       gross - fees AS total, currency
FROM (SELECT payout_id, currency, 'Charges' AS category, charges AS amount, fees AS fee FROM listed
      UNION ALL SELECT payout_id, currency, 'Refunds', refunds, 0 FROM listed
      UNION ALL SELECT payout_id, currency, 'Adjustments', adjustments, 0 FROM listed)
