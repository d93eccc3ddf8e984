-- template columns and whether the product import produces them
SELECT position, column_name, column_name IN (
  'Handle', 'Title', 'Variant SKU', 'Body (HTML)', 'Vendor', 'Tags', 'Published', 'Option1 Name',
  'Option1 Value', 'Variant Price', 'Variant Compare At Price', 'Variant Requires Shipping',
  'Variant Taxable', 'Image Src', 'Variant Image', 'Variant Inventory Policy',
  'Variant Fulfillment Service', 'Variant Weight Unit', 'Variant Grams', 'Image Position',
  'Type', 'Variant Inventory Tracker', 'Variant Barcode', 'Variant Tax Code', 'Image Alt Text',
  'Gift Card', 'SEO Title', 'SEO Description', 'Google Shopping / Google Product Category',
  'Google Shopping / Gender', 'Google Shopping / Age Group', 'Google Shopping / MPN',
  'Google Shopping / AdWords Grouping', 'Google Shopping / AdWords Labels',
  'Google Shopping / Condition', 'Google Shopping / Custom Product',
  'Google Shopping / Custom Label 0', 'Google Shopping / Custom Label 1',
  'Google Shopping / Custom Label 2', 'Google Shopping / Custom Label 3',
  'Google Shopping / Custom Label 4', 'Option2 Name', 'Option2 Value', 'Option3 Name',
  'Option3 Value', 'Cost per item') AS known
FROM template_columns ORDER BY position
