-- The columns of the tables that arrive as CSV records, and what each must hold.
SELECT *
FROM (VALUES
    ('order_reviews',
     ['review_id', 'order_id', 'review_score', 'review_comment_title', 'review_comment_message',
      'review_creation_date', 'review_answer_timestamp'],
     ['id', 'id', 'integer', 'text', 'text', 'time', 'time']),
    ('order_items',
     ['order_id', 'order_item_id', 'product_id', 'seller_id', 'shipping_limit_date', 'price',
      'freight_value'],
     ['id', 'integer', 'id', 'id', 'time', 'decimal', 'decimal']),
    ('products',
     ['product_id', 'product_category_name', 'product_name_lenght', 'product_description_lenght',
      'product_photos_qty', 'product_weight_g', 'product_length_cm', 'product_height_cm',
      'product_width_cm'],
     ['id', 'text', 'integer', 'integer', 'integer', 'decimal', 'decimal', 'decimal', 'decimal']),
    ('sellers',
     ['seller_id', 'seller_zip_code_prefix', 'seller_city', 'seller_state'],
     ['id', 'integer', 'text', 'state'])
) AS layouts(table_name, headings, kinds)
