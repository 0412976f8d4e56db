SELECT dataset, path, target_table, in_raw, in_cert, in_ana AS in_analytic,
       raw_n AS raw_records, cert_n AS cert_records, ana_n AS analytic_records
FROM al
