SELECT * FROM {{emerging_by_genre}} WHERE genre IN ('Pop', 'Rap')
