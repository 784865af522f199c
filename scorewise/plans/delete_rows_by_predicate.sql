-- Encounters without rows charging more than 50,000.00; rows with an unknown charge stay.
SELECT * FROM encounters WHERE NOT coalesce(charge_amount > 50000.00, false)
