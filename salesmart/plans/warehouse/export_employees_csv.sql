SELECT employee_id,
       array_to_string([
           CASE WHEN regexp_matches(cell, '[,"\r\n]') THEN '"' || replace(cell, '"', '""') || '"'
                ELSE coalesce(cell, '') END
           FOR cell IN [employee_id::VARCHAR, last_name, first_name, title, title_of_courtesy,
                        birth_date::VARCHAR, hire_date::VARCHAR, address, city, region, postal_code,
                        country, home_phone, "extension", photo, notes, reports_to::VARCHAR,
                        photo_path]
       ], ',') AS csv_text
FROM employees
