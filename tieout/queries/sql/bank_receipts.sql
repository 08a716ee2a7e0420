FROM statement_transactions WHERE status = 'BOOKED' AND direction = 'CREDIT' AND currency = 'EUR'
