SELECT * FROM {{genre_percentiles}} WHERE genre IN ('Pop', 'Rap')
