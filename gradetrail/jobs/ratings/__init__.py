"""Point-in-time and trend analyses of ratings in the inspection history."""
