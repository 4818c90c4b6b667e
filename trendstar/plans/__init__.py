"""Jobs: each public function of (spark, root) reads the landed tables below
``root`` and returns one result DataFrame."""
