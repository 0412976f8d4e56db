SELECT dataset, path, raw_at, cert_at, ana_at AS analytic_at,
       (epoch_us(ana_at) - epoch_us(raw_at)) / 3600000000.0 AS raw_to_analytic_hours,
       coalesce(cert_at < raw_at, false) OR coalesce(ana_at < cert_at, false) AS out_of_order
FROM al WHERE in_raw
