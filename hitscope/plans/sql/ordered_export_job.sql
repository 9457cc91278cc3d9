SELECT overall_place AS record_no, *
FROM {{catalog_ranking}}
