SELECT * FROM include(store_integrity) WHERE constraint_name = 'foreign_key'
