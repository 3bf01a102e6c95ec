WITH listed AS (
    SELECT 'productsubcategory' AS table_name, productsubcategoryid AS raw_id, productcategoryid AS parent, name, row_no
    FROM productsubcategory
    UNION ALL BY NAME
    SELECT 'productcategory' AS table_name, productcategoryid AS raw_id, name, row_no FROM productcategory
    UNION ALL BY NAME
    SELECT 'salesterritory' AS table_name, territoryid AS raw_id, name, countryregioncode, territorygroup, row_no
    FROM salesterritory
    UNION ALL BY NAME
    SELECT 'location' AS table_name, locationid AS raw_id, name, costrate, row_no FROM stocklocation
)
SELECT table_name, as_integer(raw_id) AS id, as_text(name) AS name, as_integer(parent) AS parent_id,
       as_text(countryregioncode) AS countryregioncode, as_text(territorygroup) AS territorygroup,
       as_amount(costrate) AS costrate
FROM listed
QUALIFY row_no = min(row_no) OVER (PARTITION BY table_name, id)
