SELECT journal_entry_id, journal_line_count AS line_count, total_debit_eur_amount, total_credit_eur_amount,
    journal_balance_difference_eur
FROM journal_entries WHERE abs(journal_balance_difference_eur) > 0.01
