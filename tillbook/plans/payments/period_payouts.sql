SELECT * FROM payouts WHERE issued_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'
