WITH subcategories AS (
    SELECT tidy(productsubcategoryid) AS id, tidy(productcategoryid) AS parent, tidy(name) AS subcategory, row_no
    FROM productsubcategory QUALIFY row_no = max(row_no) OVER (PARTITION BY as_integer(id))
), categories AS (
    SELECT tidy(productcategoryid) AS id, tidy(name) AS label, row_no
    FROM productcategory QUALIFY row_no = max(row_no) OVER (PARTITION BY as_integer(id))
), finished AS (
    SELECT row_no, tidy(name) AS name, split_part(name, ',', 1) AS head, tidy(productsubcategoryid) AS parent
    FROM product WHERE lower(tidy(finishedgoodsflag)) IN ('true', '1', 'yes')
)
SELECT p.row_no, name, coalesce(nullif(c.label, ''), 'Unknown') AS category, subcategory, tidy(head) AS short_name,
       array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN regexp_split_to_array(subcategory, '[-<space>]+')], '') AS hashtag
FROM finished p
JOIN subcategories s ON as_integer(s.id) = as_integer(p.parent)
LEFT JOIN categories c ON as_integer(c.id) = as_integer(s.parent)
WHERE name <> '' AND subcategory <> ''
