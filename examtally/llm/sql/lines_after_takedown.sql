-- Shared lines removed as if the toxic documents had never been there.
WITH remaining AS (
    SELECT * FROM documents ANTI JOIN (SELECT doc_id FROM labels WHERE toxic = 1) USING (doc_id)
),
earlier AS {{unshared_lines}},
later AS (WITH documents AS (SELECT * FROM remaining) SELECT * FROM {{unshared_lines}})
SELECT later.*, later.n_dropped < earlier.n_dropped AS regained_lines
FROM later JOIN earlier USING (doc_id)
