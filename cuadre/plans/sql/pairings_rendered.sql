-- Pairings rendered as interleaved text, NULL as empty text.
SELECT coalesce(cutoff_date, cutoff_date_tgt) AS cutoff_date,
       coalesce(strftime(cutoff_date_tgt, '%Y-%m-%d'), '') AS cutoff_date_tgt,
       coalesce(CAST(entity_type AS VARCHAR), '') AS value_1, coalesce(CAST(entity_type_tgt AS VARCHAR), '') AS value_1_tgt,
       coalesce(CAST(entity_code AS VARCHAR), '') AS value_2, coalesce(CAST(entity_code_tgt AS VARCHAR), '') AS value_2_tgt,
       coalesce(CAST(office_code AS VARCHAR), '') AS value_3, coalesce(CAST(office_code_tgt AS VARCHAR), '') AS value_3_tgt,
       coalesce(product_code, '') AS value_4, coalesce(product_code_tgt, '') AS value_4_tgt,
       coalesce(CAST(vintage AS VARCHAR), '') AS value_5, coalesce(CAST(vintage_tgt AS VARCHAR), '') AS value_5_tgt,
       coalesce(CAST(principal AS VARCHAR), '') AS value_6, coalesce(CAST(principal_tgt AS VARCHAR), '') AS value_6_tgt,
       coalesce(CAST(past_due AS VARCHAR), '') AS value_7, coalesce(CAST(past_due_tgt AS VARCHAR), '') AS value_7_tgt,
       coalesce(CAST(loans AS VARCHAR), '') AS value_8, coalesce(CAST(loans_tgt AS VARCHAR), '') AS value_8_tgt,
       status
FROM pairings
