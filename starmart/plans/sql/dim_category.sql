-- Subcategories flattened with their category.
SELECT s.sub_category_id, s.sub_category, c.category
FROM subcategory_master s JOIN category_master c ON s.category_id = c.category_id
