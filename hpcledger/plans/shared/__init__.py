"""SQL definitions of the merged tables shared by queries in several subject areas."""
