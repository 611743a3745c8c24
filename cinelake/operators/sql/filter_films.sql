-- With every search predicate off, all raw catalogue rows pass.
SELECT * FROM film_catalog
