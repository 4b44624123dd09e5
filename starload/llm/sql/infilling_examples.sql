WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, length(whole) AS n,
        [('0x' || sha256('1:' || doc_id)[8 * i + 1 : 8 * i + 8])::BIGINT FOR i IN range(4)] AS lots,
        least(lots[1] % (n + 1), lots[2] % (n + 1)) AS low,
        greatest(lots[1] % (n + 1), lots[2] % (n + 1)) AS high,
        CASE
            WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR lots[3] % 100 >= 90 THEN 'plain'
            WHEN lots[4] % 100 < 20 THEN 'spm'
            ELSE 'psm'
        END AS form,
        '<P>' || substring(whole, 1, low) AS head,
        '<M>' || substring(whole, low + 1, high - low) AS middle,
        '<S>' || substring(whole, high + 1) AS tail
    FROM documents
)
SELECT doc_id, n, form,
    if(form = 'plain', NULL, low) AS prefix_chars,
    if(form = 'plain', NULL, high - low) AS middle_chars,
    sha256(CASE form
        WHEN 'psm' THEN head || tail || middle
        WHEN 'spm' THEN tail || head || middle
        ELSE whole
    END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM drawn
