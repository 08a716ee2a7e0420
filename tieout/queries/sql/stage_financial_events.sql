SELECT COLUMNS(lambda name: name NOT LIKE 'reference_fx%' AND name NOT LIKE '%_eur') FROM events_with_fx
