SELECT * FROM scan_taxonomy WHERE revision = (SELECT max(revision) FROM taxonomy_files)
