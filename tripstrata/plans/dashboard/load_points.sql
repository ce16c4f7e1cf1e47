{{located_points}}
