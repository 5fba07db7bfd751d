-- What customers are matched on; null where a value matches nobody.
SELECT customer_id,
       nullif(trim(regexp_replace(lower(company_name), ' +', ' ', 'g'), ' '), '') AS clean_name,
       nullif(country, '') AS country, nullif(postal_code, '') AS postal_code,
       CASE WHEN length(regexp_replace(phone, '\D', '', 'g')) >= 7
            THEN regexp_replace(phone, '\D', '', 'g') END AS digits
FROM customers
