SELECT * FROM {{top_selling_category}}
