"""Jobs for the stored sensor feed and for counts entered manually by road crews."""
