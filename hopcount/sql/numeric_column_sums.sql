SELECT path, ordinal, column_name, sum_value FROM sums WHERE zone = 'ANALYTIC' AND numeric
