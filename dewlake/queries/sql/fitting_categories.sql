SELECT DISTINCT * FROM scraped_categories WHERE coalesce(length(category_name), 0) <= 255
