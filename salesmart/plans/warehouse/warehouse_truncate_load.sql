SELECT order_id, nullif(customer_id, '') AS customer_id, employee_id, order_date, required_date,
       shipped_date, ship_via, freight, nullif(ship_name, '') AS ship_name,
       nullif(ship_address, '') AS ship_address, nullif(ship_city, '') AS ship_city,
       nullif(ship_region, '') AS ship_region, nullif(ship_postal_code, '') AS ship_postal_code,
       nullif(ship_country, '') AS ship_country
FROM order_headers
